"""Small random tables of edge-case values. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import date, timedelta

from larderwatch.reports.indicators import SMOKING_INDICATOR
from tests.support.builders import (
    DEFAULT_ALERT_DETAILS,
    make_alert_xml,
    make_flagged_country_xml,
    make_hazard_xml,
    make_timestamp,
)

SKEWED_REFERENCE = "2020.HOT"
REFERENCES = [f"20{number:02}.AB{number}" for number in range(150)]
EDGE_CASE_REFERENCES = [
    "",
    " ",
    "X",
    "X  ",
    " X",
    "ÉCLAIR",
    "2001.AB1 ",
    "🍄",
    "🍄🍄",
    "L" * 100,
    "L" * 101,
    "L" * 256,
]
COUNTRIES = [
    "Arland",
    "Borvia",
    "Céland",
    "Dune, Isle of",
    'The "Reach"',
    "Zembla",
    "ǅemia",
    "🍄land",
]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    " ",
    "ARLAND",
    "Arland ",
    "Two\nLines",
    "back\\slash",
    "#hash",
    "L" * 256,
]
REPORTERS = [f"{name} (XX)" for name in COUNTRIES[:5]]
EDGE_CASE_REPORTERS = [
    None,
    "",
    "Arland",
    "(AR)",
    " (AR)",
    "Arland(AR)",
    "ARLAND (AR)",
    "Arland  (AR) (old)",
]
CATEGORIES = ["pesticide traces", "mould", "metals", "Mould", "All", "", None]
SUBSTANCES = ["toxin", "lead", "Lead", "dye", "glass", "", None]
ANALYTICAL_RESULTS = [
    "1",
    "2.5",
    "2,5",
    " 7 ",
    "1000000",
    "0",
    "<0.5",
    " >3",
    "1.",
    ".5",
    "1e3",
    "-2",
    "3\n",
    "٣",
    "found",
    "",
    None,
]
RISK_DECISIONS = ["serious", "not serious", "undecided", "Serious", "", None]
TEXTS = [
    "plain",
    "Plain",
    "",
    " padded ",
    "line\nbreak",
    "🍄" * 40,
    "w" * 256,
    "w" * 501,
    "w" * 1001,
    None,
]


def _make_date_strings(separator):
    date_strings = [
        "1/2/2020",
        "01/02/2020",
        " 3/2/2020 ",
        "29/02/2020",
        "31/12/2019",
        "1/1/1500",
        "29/02/2021",
        "1/13/2020",
    ]
    date_strings += [
        "00/00/0000",
        "1/1/0000",
        "1/2/20",
        "1/2/2020\n",
        "\t1/2/2020",
        "2020/02/01",
        "1/2/2020 x",
        "",
    ]
    return [text.replace("/", separator) for text in date_strings]


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.2):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def reference(self):
        """Return a random reference, skewed so that about a third of all rows share one key."""
        return (
            SKEWED_REFERENCE
            if self.random() < 1 / 3
            else self.mostly(REFERENCES, EDGE_CASE_REFERENCES)
        )

    def country(self):
        return self.mostly(COUNTRIES, EDGE_CASE_COUNTRIES)

    def day(self):
        year = self.choice([2005, 2006, 2016, 2018, 2019])
        return self.mostly(
            [date(year, 1, 1) + timedelta(self.randrange(-10, 60))],
            [None, date(1900, 1, 1)],
            0.08,
        )

    def notification(self, reference):
        text_columns = (
            "subject",
            "notification_type",
            "notification_status",
            "action_taken",
            "distribution_status",
        )
        return {
            "reference": reference,
            **{name: self.mostly(["plain"], TEXTS) for name in text_columns},
            "notification_date": self.day(),
            "last_update": self.day(),
            "notification_category": self.mostly(
                ["alert"], ["news", "Alert", "All", "", None], 0.4
            ),
            "notification_from": self.mostly(REPORTERS, EDGE_CASE_REPORTERS),
            "product": self.mostly(["figs", "rice"], ["Figs", "", None]),
            "product_category": self.mostly(["fruit", "grain"], ["Fruit", "", None]),
            "risk_decision": self.choice(RISK_DECISIONS),
        }

    def finding(self):
        return {
            "reference": self.reference(),
            "substance": self.choice(SUBSTANCES),
            "hazard_category": self.choice(CATEGORIES),
            "analytical_result": self.choice(ANALYTICAL_RESULTS),
            "units": self.choice(["mg/kg", "", None]),
        }

    def xml_text(self):
        edge_cases = [
            None,
            "",
            " ",
            "a &amp; &#181;",
            "<![CDATA[<b>&]]> c",
            "🍄" * 256,
            "t" * 501,
            "t" * 1001,
            "\n x\t",
        ]
        edge_case_types = [
            "food",
            "-",
            " ",
            "a-b",
            "\xa0a\t- follow-up - c - d - e",
            "a - " + "b" * 256,
        ]
        overrides = {
            tag: self.choice(edge_cases)
            for tag in DEFAULT_ALERT_DETAILS
            if self.random() < 0.05
        }
        base_details = {
            "NotificationType": self.mostly(
                [DEFAULT_ALERT_DETAILS["NotificationType"]], edge_case_types
            ),
            "NotificationFrom": self.mostly(REPORTERS, EDGE_CASE_REPORTERS),
            "DateOfCase": self.choice(_make_date_strings("/")),
            "LastUpdate": self.choice(_make_date_strings("/")),
            "RiskDecision": self.choice(RISK_DECISIONS[:3]),
            "DeskNote": self.choice([None, "", "note"]),
        }
        hazards = "".join(
            make_hazard_xml(
                self.mostly(SUBSTANCES[:2], edge_cases),
                self.choice(CATEGORIES),
                sampled=self.choice(_make_date_strings("-")),
            )
            for _ in range(self.randrange(4))
        )
        flags = ["0", "1", "1", " 1", "true", "", None]
        flagged = "".join(
            make_flagged_country_xml(self.country(), *self.choices(flags, k=2))
            for _ in range(self.randrange(5))
        )
        text = make_alert_xml(
            self.mostly([hazards], [None, "<row/><row>text</row>" + hazards]),
            flagged,
            **base_details | overrides,
        )
        well_formed_variants = [
            '<?xml version="1.0" encoding="UTF-8"?>\n' + text + "\n<!-- end -->",
            text.replace("Export>", "Other>").replace(
                "<Details>", '<Details kind="x">stray\n '
            ),
            text.replace(
                "</Details>",
                "<Product>last</Product><subject>lower</subject></Details>",
            ),
            text.replace("Details>", "details>"),
            text.replace("row>", "Row>"),
            "<Export/>",
        ]
        malformed_variants = [
            None,
            "",
            " \n",
            text[:-3],
            text + "junk",
            text + text,
            text.replace("figs", "a & b"),
            "<p>Busy<br></p>",
        ]
        return self.mostly([text], well_formed_variants * 2 + malformed_variants, 0.3)

    def html(self, latest_date):
        def make_date_cell():
            day = latest_date - timedelta(self.randrange(20))
            text = f"{day.day}/{day.month:02}/{day.year}"
            variants = [
                f"\n\t{text}&nbsp;",
                f"since {text}",
                f'<i title="{text}"></i>',
                "31/02/2020",
                f"{text}9",
            ]
            return f"<td>{self.mostly([text], variants)}</td>"

        def make_link_tag():
            reference = self.reference()
            url_suffix = self.mostly(
                [reference],
                [
                    reference.lower(),
                    f"{reference}&amp;lang=x",
                    f"REFERENCE={reference}",
                ],
            )
            return self.mostly(
                [f'<a href="/c?CASE_REFERENCE={url_suffix}">'],
                [f"<a class=x href='?REFERENCE={url_suffix}'>"],
            )

        entries = "".join(
            f"<tr>{make_date_cell()}{make_link_tag()}open</a></tr>"
            for _ in range(self.choice([0, 2, 8, 8, 8, 8]))
        )
        unrelated_links = '<a href="?sort=REFERENCE&amp;way=up">sort</a><a href="?reference=no">no</a>'
        return self.mostly(
            [
                f"<html><b>30/04/2021</b>{unrelated_links}<table>{entries}</table></html>"
            ],
            [None, ""],
            0.1,
        )


def generate_edge_case_tables(seed):
    """Generate all ten tables as lists of rows. Only key and required-column constraints are guaranteed to hold."""
    rng = _RandomDataGenerator(seed)
    published_references = [
        SKEWED_REFERENCE,
        *REFERENCES[:120],
        *EDGE_CASE_REFERENCES[::2],
    ]
    page_dates = [date(2021, 4, 1) - timedelta(45 * step) for step in range(20)]
    page_dates += [date(2006, 12, 31) - timedelta(20 * step) for step in range(15)] + [
        date(1996, 5, 5)
    ]
    gdp_values = [
        "1e3",
        " 2500 ",
        "-300.5",
        "+.5E4",
        "7000.",
        "0",
        "1e999",
        "NaN",
        "1d",
        "0x10",
        "1,5",
        "..",
        "",
        None,
    ]
    date_columns = ("notification_date", "last_update")

    def generate_ids(count):
        """Generate distinct IDs spanning the full bigint range."""
        return [
            2**63 - 1,
            -(2**63),
            *(rng.getrandbits(64) - 2**63 for _ in range(count - 2)),
        ]

    def make_batch_field():
        return {"batch_id": rng.choice([-3, 1, 2, 40])}

    return {
        "listing_pages": [
            {
                "page_id": 100 * crawl_id + page_index,
                "crawl_id": crawl_id,
                "start_row": 1
                + 100 * rng.mostly([page_index], [page_index + 1, page_index + 3]),
                "fetched_at": make_timestamp(100 * crawl_id + rng.randrange(3)),
                "html": rng.html(page_date),
            }
            for crawl_id, page_count in ((1, 4), (2, 12), (3, len(page_dates)))
            for page_index, page_date in enumerate(page_dates[:page_count])
        ],
        "alert_documents": [
            {
                "fetch_id": fetch_id,
                "reference": rng.choice([str.lower, str.upper])(rng.reference()),
                "fetched_at": make_timestamp(
                    rng.choice([0, 100, 101, 268, 269, 300, 368, 470, 900]),
                    rng.choice([0, 0, 1, -1]),
                ),
                "xml_text": rng.xml_text(),
            }
            for fetch_id in generate_ids(500)
        ],
        "staged_notifications": [
            {
                "stage_id": stage_id,
                **make_batch_field(),
                **rng.notification(rng.reference()),
            }
            | {
                name: rng.choice([None, *_make_date_strings("/")])
                for name in date_columns
            }
            for stage_id in generate_ids(120)
        ],
        "staged_hazards": [
            {
                **make_batch_field(),
                **rng.finding(),
                "sampling_date": rng.choice([None, *_make_date_strings("-")]),
            }
            for _ in range(80)
        ]
        * 2,
        "staged_countries": [
            {
                "batch_id": rng.choice([2, 7]),
                "reference": rng.reference(),
                "country": rng.country(),
                "flag_type": rng.randrange(3),
            }
            for _ in range(200)
        ],
        "notifications": [
            rng.notification(reference) for reference in published_references
        ],
        "notification_hazards": [
            {"hazard_id": key, **rng.finding(), "sampling_date": rng.day()}
            for key in generate_ids(500)
        ],
        "notification_countries": [
            {
                "flag_id": key,
                "reference": rng.reference(),
                "country": rng.country(),
                "flag_type": rng.mostly([0, 1], [2, -1]),
            }
            for key in generate_ids(1200)
        ],
        "country_gdp": [
            {
                "country_name": rng.country(),
                "gdp_year": rng.mostly(
                    ["2005", "2006", "2016", " 2018 ", "2019", "2020"],
                    ["2016*", "+2016", "16", None],
                ),
                "gdp_value": rng.mostly([str(rng.randrange(9000))], gdp_values, 0.5),
            }
            for _ in range(250)
        ],
        "youth_tobacco": [
            {
                "survey_year": rng.choice([2005, 2016, 2018, 2019, None]),
                "country": rng.country(),
                "survey_site": rng.choice(['a "b", c', "d\r\ne", "", None]),
                "indicator_name": rng.mostly(
                    [SMOKING_INDICATOR], ["other", SMOKING_INDICATOR + " ", None], 0.4
                ),
                "data_value": rng.mostly([rng.uniform(0, 50)], [None, math.nan, 0.0]),
            }
            for _ in range(200)
        ]
        + [{}],
    }
