"""Record parsers: Java split semantics, numeric checks, quarantine completeness, header skipping."""

from __future__ import annotations

import os
import tempfile

from quarry.plans import delivery, figures, heart
from quarry.sources.text import parse_whitespace_records

# Made-up dirty heart-study lines for the test: trailing CR and blanks, a tab, a header,
# NA, a missing and an extra field, a leading blank, commas, a word for a number, NaN.
HEART_LINES = [
    (1, "4 40 0"), (2, "7 60.0 1\r"), (3, "2\t31.0 0  "), (4, "group age label"), (5, "NA 40 1"),
    (6, "3 33"), (7, "3 33 1 1"), (8, " 3 33 1"), (9, "3,33,1"), (10, "three 33 1"), (11, ""),
    (12, "   "), (13, "5 NaN 1"), (14, "4 40 0"), (15, "+2 3.5e1 0"),
]


def test_heart_parser_keeps_good_lines_and_quarantines_the_rest(spark):
    lines = spark.createDataFrame(HEART_LINES, "line_no long, line string")
    parsed = heart.parse_heart(lines)
    good = {r["line_no"]: (r["group"], r["age"], r["label"]) for r in parsed.good.collect()}
    bad = {r["line_no"] for r in parsed.quarantine.collect()}
    assert set(good) == {1, 2, 3, 13, 14, 15}
    assert good[2] == (7.0, 60.0, 1.0) and good[15] == (2.0, 35.0, 0.0)
    assert good[1] == good[14]
    assert set(good) | bad == {n for n, _ in HEART_LINES} and not (set(good) & bad)


def test_delivery_parser_needs_finite_parcels_and_time(spark):
    # Made-up delivery lines: NaN time, an 'x' truck age (allowed), an upper-case region.
    lines = spark.createDataFrame([(1, "north 5 2 1.5"), (2, "south 4 x 2.0"), (3, "NORTH 3 1 NaN"),
                                   (4, "east 2 1"), (5, "west\t7\t3\t4.25\r")], "line_no long, line string")
    parsed = delivery.parse_delivery(lines)
    good = {r["line_no"]: r for r in parsed.good.collect()}
    assert set(good) == {1, 2, 5}
    assert good[2]["truck_age"] is None and good[5]["delivery_time"] == 4.25
    assert {r["line_no"] for r in parsed.quarantine.collect()} == {3, 4}


def test_string_fields_keep_exact_text(spark):
    lines = spark.createDataFrame([(1, "a  b"), (2, "a b")], "line_no long, line string")
    parsed = parse_whitespace_records(lines, [("x", "string"), ("y", "string")], required_numeric=[])
    assert sorted((r["x"], r["y"]) for r in parsed.good.collect()) == [("a", "b"), ("a", "b")]


def test_comma_text_skips_one_header_per_file(spark):
    folder = tempfile.mkdtemp(prefix="quarry-figtext-")
    for i, rows in enumerate([["square,rectangle,white,Y", "circle,ellipse,,N"],
                              ["square,ellipse,grey ,N", "bad,record", "Square,rectangle,white,Y,"]]):
        with open(os.path.join(folder, f"part-{i}.txt"), "w") as fh:
            fh.write("head,body,color,label\n" + "\n".join(rows) + "\n")
    parsed = figures.comma_figures(spark, folder)
    good = sorted(tuple(r[c] for c in ["head", "body", "color", "label"]) for r in parsed.good.collect())
    assert good == sorted([("square", "rectangle", "white", "Y"), ("circle", "ellipse", "", "N"),
                           ("square", "ellipse", "grey ", "N"), ("Square", "rectangle", "white", "Y")])
    assert [r["value"] for r in parsed.quarantine.collect()] == ["bad,record"]


def test_jobs_save_rejected_lines_and_the_fit_beside_their_result(spark, sf001):
    good = heart.text_scan_whitespace(spark, sf001).count()
    rejected = spark.table("heart_line_quarantine")
    assert rejected.columns == ["line_no", "line"] and rejected.count() > 0
    assert good + rejected.count() == heart.lines(spark, sf001).count()
    scored = delivery.delivery_time_holdout(spark, sf001).first()
    fit = spark.table("delivery_time_fit").first()
    assert abs(fit["intercept"] + fit["slope"] * scored["parcels"] - scored["prediction"]) < 1e-9
    kept = delivery.records(spark, sf001).count()
    assert kept + spark.table("delivery_line_quarantine").count() == delivery.lines(spark, sf001).count()
