"""Edge-case tests for column functions. All malformed markup here is synthetic."""

import html
import math
import random
import tracemalloc
from datetime import date
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larderwatch.execution import create_small_dataframe
from larderwatch.functions import conversions, distributions, markup, text
from larderwatch.functions.alert_xml import parse_alert_sections
from larderwatch.ingest import documents, inspection, listing
from larderwatch.schemas import TEXT, schema
from tests.support import by_hand
from tests.support.builders import (
    make_alert_xml,
    make_download_row,
    make_flagged_country_xml,
    create_dataframe,
    make_hazard_xml,
    make_listing_page_row,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dictionary to its value."""

    def assert_cases(column_fn, cases):
        input_df = create_small_dataframe(
            spark, [{"given": value} for value in cases], schema(given=TEXT)
        )
        assert (
            dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases
        )

    return assert_cases


def test_reporter_name(check):
    valid_cases = {
        "Arland (AR)": "Arland",
        "Arland(AR)": "Arlan",
        "A  (B) (C)": "A ",
        " (AR)": "",
    }
    check(text.reporter_name, valid_cases | dict.fromkeys(["(AR)", "Arland", "", None]))


def test_truncate_text(check):
    check(
        lambda col: text.truncate_text(col, 3),
        {"abc": "abc", "abcd": "d", "abcdefgh": "defgh", "🍄🍄🍄x": "x"},
    )
    check(
        lambda col: text.truncate_text(col, 3, "head"), {"ab": "ab", "abcdefgh": "abc"}
    )


def test_pad_or_truncate(check):
    check(
        lambda col: text.pad_or_truncate(col, 4),
        {"ab": "xxab", "abcdef": "abcd", " ": "xxx ", "": "", None: None},
    )


def test_strip_white_space(check):
    check(
        text.strip_white_space, {"\t\xa0a b \r\n": "a b", "\u200ba": "\u200ba", " ": ""}
    )


def test_day_month_year(check):
    valid_cases = {
        "1/2/2020": date(2020, 2, 1),
        " 29/02/2020 ": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "29/02/2021",
        "0/1/2020",
        "1/1/0000",
        "1/2/20",
        "001/2/2020",
        "1-2-2020",
        "1/2/2020\n",
        "2020",
        "",
        None,
    ]
    check(conversions.day_month_year, valid_cases | dict.fromkeys(invalid_inputs))


def test_finite_number(check):
    valid_cases = {" -1.5E+3 ": -1500.0, "+.5": 0.5, "7.": 7.0}
    check(
        conversions.finite_number,
        valid_cases
        | dict.fromkeys(["1e999", "NaN", "Infinity", "1d", "0x1p3", "1,5", ".", ""]),
    )


def test_entities_are_decoded_once(check):
    decoded = {
        "a&amp;b": "a&b",
        "&amp;lt;&lt;": "&lt;<",
        "&#65;&#x1F344;&eacute;;&apos;": "A🍄é;'",
    }
    check(
        markup.decode_entities,
        decoded
        | {
            unchanged: unchanged
            for unchanged in ["a & b", "&nosuch;", "&#xD800;&#99999999;", "", None]
        },
    )


def test_link_targets_extracts_only_quoted_href_attributes(check):
    check(
        markup.link_targets,
        {
            """<A title="a > b" HREF = 'one'><link\nhref="it's">""": ["one", "it's"],
            """<a data-href="no" title='href="no"'> href="no" <a href=bare><a href="">""": [
                ""
            ],
            """<!-- <a href="no"> --><script>'<a href="no">'</script><a href="yes">""": [
                "yes"
            ],
            f"""<a {"x='y' " * 20_000} href="far">""": ["far"],
            '<a href="cut': [],
        },
    )


def test_page_dates_matches_only_entire_text_nodes(check):
    day = date(2020, 2, 1)
    check(
        listing.page_dates,
        {
            "<td>\n1/2/2020&nbsp;</td><td>1&#47;2&sol;2020</td><td>2/2/2020</td>": [
                date(2020, 2, 2),
                day,
                day,
            ],
            "<td>on 1/2/2020</td><td>a > 1/2/2020</td><td>1/2/2020 < b</td>": [],
            '<i title=">1/2/2020<b"></i><!-- <td>1/2/2020</td> -->': [],
            f"<td>{' ' * 50_000}1/2/2020</td>": [day],
            None: [],
        },
    )


def test_extraction_matches_html_parser_on_random_markup(check):
    fragments = [
        *(
            "<td>",
            "</td>",
            "<br/>",
            "<!DOCTYPE html>",
            "<td class=it's>",
            "<td\ntitle = '>4/4/2020<b>' nowrap=''>",
        ),
        *(
            "<!-- <b>5/5/2020</b> <a href='?REFERENCE=no'> -->",
            "<script>'<b>6/6/2020</b>'</script>",
        ),
        *(
            '<a href="?a=1&amp;REFERENCE=b&#49;">',
            "<A title='a > b' HREF='?REFERENCE='>",
            '<a href="?REFERENCE">',
        ),
        *(
            "1/2/2020",
            "29/02/2020",
            "30/02/2020",
            "3&#47;3&#x2F;2020",
            " ",
            "\n\t",
            "&nbsp;",
            "word",
            " > ",
            " < ",
        ),
    ]
    rng = random.Random(5)
    pages = [f"<p>{''.join(rng.choices(fragments, k=30))}</p>" for _ in range(500)]

    check(
        listing.page_dates,
        {page: by_hand.ListingPageParser(page).dates for page in pages},
    )
    check(
        listing.linked_references,
        {page: by_hand.ListingPageParser(page).references for page in pages},
    )


def test_crawl_stops_at_first_page_reaching_window_start(spark):
    days = ["9/1/2021", "7/1/2021", "none", "5/1/2021", "6/1/2021", "3/1/2021"]
    pages = [
        make_listing_page_row(page_id, day, []) for page_id, day in enumerate(days, 1)
    ]
    pages += [
        make_listing_page_row(7, "8/1/2021", []) | {"start_row": pages[3]["start_row"]},
        make_listing_page_row(8, "6/1/2021", [], crawl_id=2),
    ]
    window = listing.DateWindow(date(2021, 1, 5), date(2021, 1, 8))

    selected_df = listing.pages_in_windows(
        listing.build_page_index(create_dataframe(spark, "listing_pages", pages)),
        [window],
    )

    assert sorted(row.page_id for row in selected_df.collect()) == [2, 4, 7, 8]


def test_document_rejection_reasons(spark):
    valid_xml = make_alert_xml()
    billion_laughs = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
    )
    cases = {
        None: "not_fetched",
        **dict.fromkeys(
            [
                "",
                " ",
                valid_xml[:-1],
                valid_xml + "x",
                valid_xml + valid_xml,
                make_alert_xml(Subject="&nbsp;"),
            ],
            "malformed",
        ),
        f'<!DOCTYPE a [<!ENTITY e0 "ha">{billion_laughs}]>'
        + make_alert_xml(Subject="&e9;"): "malformed",
        '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hostname">]>'
        + make_alert_xml(Subject="&e;"): "malformed",
        **dict.fromkeys(
            [
                "<a/>",
                make_alert_xml(Product=None),
                valid_xml.replace("Subject>", "subject>"),
            ],
            "missing_tag",
        ),
        make_alert_xml(NotificationType=""): "empty_type",
        **dict.fromkeys(
            [
                valid_xml,
                make_alert_xml(NotificationType=" ", DateOfCase=None, Product=""),
                make_alert_xml("<row/>", None),
            ]
        ),
        '<?xml version="1.0" encoding="UTF-16"?>' + valid_xml: None,
    }
    downloads_df = create_dataframe(
        spark,
        "alert_documents",
        [make_download_row(fetch_id, "AA", xml) for fetch_id, xml in enumerate(cases)],
    )

    parsed_df = documents.parse_documents(downloads_df).orderBy("fetch_id")

    assert [row.reason for row in parsed_df.collect()] == list(cases.values())


def test_incomplete_rows_count_towards_row_numbers(spark):
    flags = [
        make_flagged_country_xml(distr=distr, orig=orig)
        for distr, orig in [("1", "1"), (None, "1"), ("1", " 1"), ("01", "")]
    ]
    xml = make_alert_xml(
        make_hazard_xml("a", category=None) + make_hazard_xml("b", ""), "".join(flags)
    )
    parsed_df = documents.parse_documents(
        create_dataframe(spark, "alert_documents", [make_download_row(1, "AA", xml)])
    )

    hazards_df, countries_df = (
        documents.explode_child_rows(parsed_df, kind).filter("complete")
        for kind in ("hazards", "countries")
    )

    assert hazards_df.select("row_no", "substance", "hazard_category").collect() == [
        (2, "b", "")
    ]
    assert countries_df.select("row_no", "flag_type").collect() == [
        (1, 0),
        (3, 1),
        (4, 2),
    ]


def test_parses_batch_with_only_null_xml(spark):
    parsed_df = documents.parse_documents(
        create_dataframe(spark, "alert_documents", [make_download_row(1, "AA", None)])
    )
    assert parsed_df.first().reason == "not_fetched"


def test_cleaning_losses_are_reported_by_type_and_column(spark):
    cases = {
        make_alert_xml(Product="p" * 255): set(),
        make_alert_xml(Product="p" * 256, Subject="s" * 501): {
            ("head_dropped", "product"),
            ("head_dropped", "subject"),
        },
        make_alert_xml(NotificationType="food - follow-up"): {
            ("word_split", "notification_type")
        },
        make_alert_xml(NotificationType="a - b - c - d - e"): {
            ("pieces_dropped", "notification_type")
        },
        make_alert_xml(flagged=make_flagged_country_xml(distr="1") * 2): {
            ("distribution_hidden", "flag_type")
        },
        make_alert_xml(flagged=make_flagged_country_xml(orig="01")): {
            ("role_assumed", "flag_type")
        },
        make_alert_xml(
            flagged=make_flagged_country_xml(None, orig="0")
            + make_flagged_country_xml(orig=None)
        ): set(),
        make_alert_xml(Product="p" * 256, Subject=None): set(),
        None: set(),
    }
    downloads_df = create_dataframe(
        spark,
        "alert_documents",
        [make_download_row(fetch_id, "aa", xml) for fetch_id, xml in enumerate(cases)],
    )

    expected = [
        (fetch_id, "AA", *loss)
        for fetch_id, losses in enumerate(cases.values())
        for loss in losses
    ]
    assert sorted(inspection.cleaning_losses(downloads_df).collect()) == sorted(
        expected
    )


def test_tail_probabilities_match_closed_forms_and_tables():
    for t in (0.0, 0.3, 2.0, 40.0):
        assert distributions.t_two_sided_p_value(t, 1) == pytest.approx(
            1 - 2 * math.atan(t) / math.pi
        )
        assert distributions.t_two_sided_p_value(-t, 2) == pytest.approx(
            1 - t / math.sqrt(2 + t * t)
        )
        assert distributions.f_test_p_value(t, 2, 300) == pytest.approx(
            (1 + t / 150) ** -150, rel=1e-10, abs=0
        )
    critical_values = [distributions.t_critical(dof) for dof in (1, 10, 100, 10**6)]
    assert critical_values == pytest.approx(
        [12.706205, 2.228139, 1.983972, 1.959966], abs=1e-6
    )


def test_omnibus_statistic_of_normal_samples_follows_chi_squared():
    samples = np.random.default_rng(0).normal(size=(20_000, 200))
    z = (samples - samples.mean(1, keepdims=True)) / samples.std(1, keepdims=True)

    values = [
        distributions.omnibus_statistic(200, *moments)
        for moments in zip((z**3).mean(1), (z**4).mean(1))
    ]

    assert np.mean(values) == pytest.approx(2, abs=0.06)
    assert np.mean(np.array(values) > 5.991) == pytest.approx(0.05, abs=0.01)
    assert distributions.omnibus_statistic(7, 0.1, 3.0) is None


def test_every_named_entity_is_decoded(table):
    entities = [f"&{name}" for name in html.entities.html5 if name.endswith(";")]

    decoded_df = table("text", zip(entities)).select(
        "text", markup.decode_entities(F.col("text"))
    )

    assert dict(decoded_df.collect()) == {
        entity: html.unescape(entity) for entity in entities
    }


def test_parser_does_not_materialize_whole_batch_as_python_objects(spark):
    subjects = [f"{i} {'figs ' * 400}" for i in range(4000)]
    xml_batch = pa.array(
        [
            None,
            "<cut",
            *(make_alert_xml(Subject=subject) for subject in [*subjects, subjects[0]]),
        ]
    )
    with patch.object(F, "arrow_udf") as mock_arrow_udf:
        parse_alert_sections(
            F.col("xml_text"), documents.DETAIL_TAGS, documents.ROW_TAGS
        )
    parse_batch, _ = mock_arrow_udf.call_args.args
    assert parse_batch(xml_batch[:1]).to_pylist() == [None]

    tracemalloc.start()
    try:
        parsed = parse_batch(xml_batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert [row and row["Details"]["Subject"] for row in parsed.to_pylist()] == [
        None,
        None,
        *subjects,
        subjects[0],
    ]
    assert peak_bytes < xml_batch.nbytes / 2
