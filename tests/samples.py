"""Test input rows. All names, metrics, URLs and malformed lines are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from adlens.sources.exports import HEADER

# Synthetic URL parameters covering malformed input and edge cases.
URLS = [
    None,
    "",
    "&&",
    "utm_source=x",
    "utm_source=NaN&utm_medium=CPC&flag&=orphan&a=b=c&a=",
    "utm_campaign=spring",
    "utm_campaign=spring&utm_source=feed",
    "utm_source=Feed&utm_campaign=Spring&utm_medium=cpc",
    "utm_campaign=NaN&utm_campaign=later",
    "utm_campaign=nano",
    "utm_campaign=nan\n",
    "utm_campaign=&utm_campaign=z",
    "UTM_CAMPAIGN=upper",
    "xutm_campaign=a#b",
    "utm_campaign=%6Ean",
    "utm_campaign=big%20sale",
    "utm_campaign=big sale",
    "utm_campaign= Big+-_%53ale_",
    "utm_campaign=big%252520sale",
    "utm_campaign=+",
    "utm_campaign=-",
    "utm_campaign=50%off%",
    "utm_campaign=%D0%9A%D0%B8%D1%97%D0%B2",
    "utm_campaign=КИЇВ",
    "utm_campaign=😀%F0%9F%98%80",
    "utm_campaign=%EF%BF%BD",
    "utm_campaign=bad%FF",
    "utm_campaign=bad%25FF",
    "utm_campaign=%ED%A0%80",
    "utm_campaign=nul%00",
    "utm_campaign=raw\0nul",
    "utm_term=" + "x" * 5000 + "&utm_campaign=far" + "%20" * 700,
]

CAMPAIGNS = [
    ("c1", "Alpha summer | Leads"),
    ("c1", "Alpha summer | Leads"),
    ("c2", "Beta"),
    ("c2", "Béta renamed"),
    ("c3", None),
    ("c4", "Alpha summer | Leads"),
    ("c5", ""),
    ("idle", "Zeta"),
    ("idle", None),
    (None, "No id"),
]
ADSETS = [
    ("a1", "Wide"),
    ("a2", "Narrow"),
    ("a2", "Narrow"),
    ("a2", "Ｎarrow"),
    ("a3", None),
    ("a3", "Unknown Adset"),
    ("a4", "😀"),
    ("c1", "Same id as a campaign"),
    (None, None),
]
GOOGLE_CAMPAIGNS = [
    "Beta",
    "beta ",
    "leads_ALPHA-summer new",
    "Unknown Campaign",
    "",
    "|",
    None,
]

# Synthetic malformed export lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "2024-05-01,a,b,1,2,3,4,5,6": "bad_field_count",
    "2024-05-01,a,b,1,2,3,4,5,6,u,": "bad_field_count",
    "Total: 12 rows": "bad_field_count",
    " ": "bad_field_count",
    '2024-05-01,"a,b,1,2,3,4,5,6,u': "bad_quoting",
    '2024-05-01,"a"x,b,1,2,3,4,5,6,u': "bad_quoting",
    '2024-05-01,a"x,b,1,2,3,4,5,6,u': "bad_quoting",
    '2024-05-01, "a",b,1,2,3,4,5,6,u': "bad_quoting",
    '2024-05-01,a,b,1,2,3,4,5,6,u,"': "bad_quoting",
    "2023-02-29,a,b,1,2,3,4,5,6,u": "bad_ad_date",
    "2024-5-1,a,b,1,2,3,4,5,6,u": "bad_ad_date",
    "0000-01-01,a,b,1,2,3,4,5,6,u": "bad_ad_date",
    "2024-05-01 ,a,b,1,2,3,4,5,6,u": "bad_ad_date",
    HEADER.upper(): "bad_ad_date",
    "2024-05-01,a,b,1.0,2,3,4,5,6,u": "bad_spend",
    "2024-05-01,a,b,1, 2,3,4,5,6,u": "bad_impressions",
    "2024-05-01,a,b,1,2,+3,4,5,6,u": "bad_reach",
    "2024-05-01,a,b,1,2,3,٤,5,6,u": "bad_clicks",
    "2024-05-01,a,b,1,2,3,4,5\n,6,u": "bad_leads",
    "2024-05-01,a,b,1,2,3,4,5,9223372036854775808,u": "bad_value",
}


def to_csv_line(values: tuple, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_edge_case_tables(seed: int = 1, n_rows: int = 900) -> dict[str, list[tuple]]:
    """Generate all seven tables with many nulls, zeros, negatives, ties, duplicates and unknown ids.

    A third of the Facebook rows are duplicates of a single row, which skews the data.
    """
    rng = random.Random(seed)
    days = [date(2024, 1, 20) + timedelta(n) for n in [*range(45), 100, 101, 400]] + [
        None
    ]

    def make_row(campaigns: list, adsets: list) -> tuple:
        scales = (40_000, 1600, 900, 23, 2, 45_000)
        measures = (
            rng.choice(
                [None, 0, -scale, scale, scale, *rng.sample(range(5 * scale), 5)]
            )
            for scale in scales
        )
        ids = rng.choice(campaigns), rng.choice(adsets)
        return (rng.choice(days), *ids, *measures, rng.choice(URLS))

    def make_facebook_row() -> tuple:
        campaigns = ["c1", "c1", "c2", "c3", "c4", "c5", "C1", None]
        return make_row(campaigns, ["a1", "a1", "a2", "a3", "a4", "lost", None])

    facebook = [make_facebook_row() for _ in range(n_rows)]
    facebook += rng.sample(facebook, n_rows // 10)
    hot_key_row = (
        date(2024, 2, 20),
        "c1",
        "a1",
        900,
        160,
        100,
        23,
        1,
        450,
        "utm_campaign=spring",
    )
    facebook += [hot_key_row] * (len(facebook) // 2)
    rng.shuffle(facebook)

    google = [
        make_row(GOOGLE_CAMPAIGNS, ["Wide", "wide", "", None])
        for _ in range(n_rows // 2)
    ]
    names_by_id = dict(ADSETS + CAMPAIGNS)
    google += [
        (day, names_by_id.get(campaign), names_by_id.get(adset), *rest)
        for day, campaign, adset, *rest in rng.sample(facebook, n_rows // 5)
    ]

    key_rows = [
        hot_key_row,
        *rng.sample(facebook, n_rows // 10),
        *(make_facebook_row() for _ in range(20)),
    ]
    restatements = []
    for restatement_id in rng.sample(range(10_000), n_rows // 3):
        key_row, measures = rng.choice(key_rows), make_facebook_row()[3:9]
        issued_at = datetime(2024, 6, rng.randint(1, 3), tzinfo=UTC)
        restatements.append(
            (
                restatement_id,
                issued_at,
                rng.random() < 0.3,
                *key_row[:3],
                *measures,
                key_row[9],
            )
        )
    restatements += rng.sample(restatements, n_rows // 30)

    csv_lines = [to_csv_line(values, quote_all=rng.random() < 0.2) for values in google]
    csv_lines += [
        *MALFORMED_LINES,
        HEADER,
        "",
        None,
        ',"a,""b""",,-0,007,,,,,',
        csv_lines[0],
    ]
    rng.shuffle(csv_lines)
    lines = [
        (line_id, rng.choice(["a.csv", "b.csv"]), text)
        for line_id, text in enumerate(csv_lines)
    ]

    payment_dates = [*days, date(2023, 12, 31), date(2024, 3, 8)]
    sales_campaigns = [*GOOGLE_CAMPAIGNS, "Alpha summer | Leads", "Only in the books"]
    amounts = [None, 0, -45_000, 45_000, 45_000, 312_500]
    sales = [
        (n, *map(rng.choice, (payment_dates, sales_campaigns, amounts)))
        for n in range(n_rows // 4)
    ]
    return {
        "facebook": facebook,
        "google": google,
        "campaigns": CAMPAIGNS,
        "adsets": ADSETS,
        "restatements": restatements,
        "lines": [*lines, (-1, "only_header.csv", HEADER)],
        "sales": sales,
    }
