-- Each logged failure once, with its authority if it has one.
SELECT DISTINCT *,
       nullif(lower(regexp_extract(
           url, '^[\s\pZ]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)), '') AS authority
FROM audit_failures
