"""Edge-case rows for every input table. All data, including malformed text, is synthetic."""

from __future__ import annotations

import random

from tests.support import (
    time_after_start,
    make_failure,
    make_report,
    report_text,
    make_response,
    scan,
    sitemap_index,
    urlset,
)

HOME_URL = "https://a.example/"
SPECIAL_CHARS_URL = 'https://a.example/ü,"😀"\nx'

SCANS = [
    scan(
        1, url_target=f" {HOME_URL}\t", runs_per_url=40, base_url="named.example:8080/"
    ),
    scan(2, base_url="\u3000a.example ", max_urls=3, output_dir="site"),
    scan(3, base_url="a.example", max_urls=0, output_dir="site"),
    scan(4, base_url="a.example", max_urls=-1),
    scan(5, base_url="https://b.example/shop/", runs_per_url=-2),
    scan(
        6, csv_input_file="list.csv", disable_mobile=True, output_dir="../up/_hidden:x"
    ),
    scan(
        7, csv_input_file="list.csv", disable_mobile=True, output_dir="../up/_hidden:x"
    ),
    scan(8, csv_input_file="absent.csv", base_url="a.example"),
    scan(9, csv_input_file="blank.csv"),
    scan(10, url_target=" ", max_urls=-5),
    scan(11, base_url=" "),
    scan(12),
    scan(
        13,
        url_target="//User@B.example:1/x",
        output_dir="site",
        started_at=time_after_start(days=2),
    ),
    scan(-14, base_url="é" * 300, output_dir=""),
]

ROBOTS_TXT = "SITEMAP: maps/../i.xml\u2028sitemap:\r  Sitemap: /no"
PAGES = [
    HOME_URL,
    HOME_URL,
    f"{HOME_URL}😀",
    f"{HOME_URL}ｗ",
    "HTTP://A.example#top",
    "x.PDF",
]

RESPONSES = [
    make_response(1, "http://a.example/robots.txt", ROBOTS_TXT),
    make_response(
        2,
        "http://a.example/i.xml",
        sitemap_index("http://a.example/i.xml", "ring0", "gone"),
    ),
    *(
        make_response(10 + n, f"ring{n}", sitemap_index(f"ring{(n + 1) % 11}", "set"))
        for n in range(11)
    ),
    make_response(
        30,
        "set",
        urlset(HOME_URL, "https://a.example/old"),
        fetched_at=time_after_start(days=-1),
    ),
    make_response(31, "set", None, status=503, fetched_at=time_after_start(hours=-1)),
    make_response(32, "set", None),
    make_response(33, "set", urlset(*PAGES)),
    make_response(34, "gone", urlset("https://a.example/unseen"), status=404),
    make_response(35, "https://b.example/robots.txt", "Sitemap: /never", status=None),
    make_response(
        36,
        "https://b.example/shop/sitemap.xml",
        urlset("https://b.example/?a=1&b")[:-4],
    ),
    make_response(37, "http://www.a.example", "<html>", status=200),
    make_response(38, "https://a.example", "", status=204),
]

URL_LIST_LINES = [
    {"line_id": line_id, "csv_input_file": name, "line": line}
    for line_id, name, line in [
        (9, "list.csv", HOME_URL),
        (3, "list.csv", f"\xa0{HOME_URL} ,note"),
        (4, "list.csv", '"' + SPECIAL_CHARS_URL.replace('"', '""') + '",note'),
        (5, "list.csv", '"half"way,"open'),
        (6, "list.csv", '"never closed,x'),
        (7, "list.csv", "http://a.example/"),
        (8, "blank.csv", '"",x'),
    ]
]

RUN_FOLDERS = [
    {
        "output_dir": "site",
        "run_name": name,
        "is_dir": is_dir,
        "created_at": time_after_start(hours=hours),
    }
    for name, is_dir, hours in [
        ("run_002_old", True, -30),
        ("run_002_old", True, -30),
        ("run_1", True, -1),
        ("run_7", True, 0),
        ("run_99", False, -1),
        ("run_1234567890", True, -1),
        ("run_٣", True, -1),
    ]
]


def _build_reports() -> list[dict]:
    rng = random.Random(1)
    rows = []
    # One page with many runs that arrive out of order, with occasional SEO score changes.
    for index in range(1, 121):
        run = rng.randint(1, 36)
        mode = rng.choice(["desktop", "mobile"])
        display_fields = {
            "displayValue": rng.choice(["1.1 s", "1.2 s", "1.3 s", "1.4 s", "1,4 s"])
        }
        text = report_text(
            HOME_URL,
            score=rng.choice([0.2, 0.5, 0.9, 1, None]),
            time=time_after_start(hours=rng.randint(-200, 200)),
            seo=rng.choice([1, 1, 1, 0.5]),
            auditorVersion=rng.choice(["9.0", "10.0", "10.1"]),
            audits={
                "largest-contentful-paint": {**display_fields, "numericValue": 1200}
            },
        )
        path = f"out/run_{run}/a.example__{mode}.json"
        arrived_at = time_after_start(hours=rng.randint(0, 60))
        rows.append(
            make_report(
                index,
                text,
                report_path=path,
                run_iteration=run,
                mode=mode,
                arrived_at=arrived_at,
            )
        )
    items = [
        {"url": "https://CDN.example/a.js", "transferSize": 5},
        7,
        {"url": "data:,x"},
        None,
    ]
    audits = {"odd": 5, "text": {"score": "0"}, "x": {"score": 0}}
    audits["network-requests"] = {"details": {"items": items * 2}}
    texts = [
        "{}",
        "[]",
        "7",
        "\t",
        None,
        "{} {}",
        '{"requestedUrl": "cut',
        '{"timing": 5, "categories": {"seo": [1], "performance": {"score": "0.25"}}}',
        report_text(
            "no-scheme/x", timing={"total": None}, fetchTime="2025-02-30T00:00:00Z"
        ),
        report_text(HOME_URL, fetchTime="2025-03-09T04:30:00+02:00", audits=audits),
        *(
            report_text(f"{HOME_URL}r{n}", finalDisplayedUrl=f"{HOME_URL}r{n + 1}")
            for n in range(9)
        ),
        *(
            report_text(f"{HOME_URL}l{n}", finalDisplayedUrl=f"{HOME_URL}l{n % 2 + 1}")
            for n in range(3)
        ),
    ]
    rows += [make_report(200 + index, text) for index, text in enumerate(texts)]
    slug = SPECIAL_CHARS_URL.removeprefix("https://").replace("/", "_")
    for scan_id in (6, 7):
        path = f"../up/_hidden:x/run_1/{slug}_desktop.json"
        text = report_text(
            SPECIAL_CHARS_URL, score=0.00001 * scan_id, timing={"total": 1.5e9}
        )
        rows.append(make_report(300 + scan_id, text, scan_id=scan_id, report_path=path))
    rows.append(make_report(310, report_text(), scan_id=-14, mode="tablet"))
    rows.append(make_report(311, report_text(), scan_id=404))
    rows.append(make_report(312, report_text(score=0.1), scan_id=13))
    return rows + rows[::7] + [rows[0]] * 50


AUDIT_FAILURES = [
    make_failure(1, HOME_URL, run_iteration=38),
    make_failure(1, HOME_URL, run_iteration=38),
    make_failure(
        2,
        "https://A.example/x",
        failed_at=time_after_start(minutes=10),
        exit_code=1,
        stderr="[x][A_B][C]",
    ),
    make_failure(
        3, HOME_URL, failed_at=time_after_start(minutes=15, microseconds=1), exit_code=1
    ),
    make_failure(4, "a.example", exit_code=2, stderr="[info]"),
    make_failure(20_000_000_000, HOME_URL, failed_at=time_after_start(minutes=5)),
]

TABLES = {
    "scans": SCANS,
    "responses": RESPONSES,
    "url_list_lines": URL_LIST_LINES,
    "run_folders": RUN_FOLDERS,
    "reports": _build_reports(),
    "audit_failures": AUDIT_FAILURES,
}
