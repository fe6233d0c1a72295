"""Analytics built on audit results and the audit plan: pages, sites, redirects and data quality."""
