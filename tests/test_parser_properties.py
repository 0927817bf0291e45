"""Property tests: the Spark validation of raw lines agrees with the rules written in plain Python,
on random lines (made up for the test) of digits, signs, dots, separators, spaces, carriage
returns and letters."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabula.sources.flowers import SPECIES_CODES, parse_flower_lines

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"-?[0-9]+")


def _int32(text: str) -> bool:
    return bool(INTEGER.fullmatch(text)) and -(2**31) <= int(text) <= 2**31 - 1


def rating_reason(line: str) -> str:
    if line == "":
        return "empty"
    f = line.split("\t")
    if len(f) < 3:
        return "few_fields"
    if not _int32(f[0]):
        return "bad_user"
    if not _int32(f[1]):
        return "bad_item"
    if not DECIMAL.fullmatch(f[2]):
        return "bad_rating"
    return "ok"


def flower_ok(line: str) -> bool:
    f = line.split(",")
    while f and f[-1] == "":
        f.pop()
    return (
        len(f) == 5
        and all(DECIMAL.fullmatch(x.strip(" ")) for x in f[:4])
        and f[4] in SPECIES_CODES
    )


field = st.one_of(
    st.text(alphabet="0123456789", min_size=1, max_size=11),
    st.text(alphabet="0123456789-+. a\r", max_size=6),
    st.sampled_from(["4.0", "-7", "2147483648", "-2147483648", "four", "", " 5", "3\r"]),
)
rating_lines = st.lists(st.lists(field, min_size=0, max_size=5).map("\t".join), min_size=50, max_size=120)
species = st.sampled_from([*SPECIES_CODES, "iris-setosa", "Iris-virginica ", "", "?"])
flower_lines = st.lists(
    st.tuples(st.lists(field, min_size=0, max_size=5), species, st.sampled_from(["", ",", ",,", ", "])).map(
        lambda t: ",".join([*t[0][:4], t[1]]) + t[2]
    ),
    min_size=50,
    max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=flower_lines)
def test_flower_lines_land_in_exactly_one_output(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    parsed = parse_flower_lines(df)
    good = {r["line_id"] for r in parsed.rows.select("line_id").collect()}
    bad = {r["line_id"] for r in parsed.quarantine.select("line_id").collect()}
    assert good | bad == set(range(len(lines))) and not good & bad
    assert good == {i for i, line in enumerate(lines) if flower_ok(line)}


GROUP = re.compile(r"\[([^\[\]]*)\]")


def body_pairs(line: str):
    """Pairs of a valid line, or None when the line is invalid."""
    groups = [g.split(",") for g in GROUP.findall(line.replace(" ", ""))]
    if any(len(g) < 2 or not DECIMAL.fullmatch(g[0]) or not DECIMAL.fullmatch(g[1]) for g in groups):
        return None
    return [(pos, float(g[0]), float(g[1])) for pos, g in enumerate(groups)]


number = st.sampled_from(["170", "65.5", "1", "-3", "7.", "x", ""])
group = st.lists(number, min_size=0, max_size=3).map(lambda xs: "[" + ", ".join(xs) + "]")
body_lines = st.lists(
    st.lists(st.one_of(group, st.sampled_from(["[", "]", ";", " ", "n/a", ",", "[["])), max_size=5).map("".join),
    min_size=40,
    max_size=80,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=body_lines)
def test_body_pairs_follow_the_rules(spark, lines):
    from tabula.sources.bodies import parse_body_lines

    df = spark.createDataFrame([(i, "male", line) for i, line in enumerate(lines)], "line_id long, sex string, line string")
    parsed = parse_body_lines(df)
    got = {}
    for r in parsed.rows.collect():
        got.setdefault(r["line_id"], []).append((r["pair_pos"], r["height"], r["weight"]))
    bad = {r["line_id"] for r in parsed.quarantine.collect()}
    for i, line in enumerate(lines):
        want = body_pairs(line)
        if want is None:
            assert i in bad and i not in got
        else:
            assert i not in bad and sorted(got.get(i, [])) == want


def house_rows(lines: list[str]):
    """``{line_id: (square, price)}`` of the valid lines, by the rules written plainly."""
    header = lines[0]
    names = [n.strip() for n in header.split(";")]
    out = {}
    for i, line in enumerate(lines):
        if line.strip(" ") == header.strip(" "):
            continue
        f = line.split(";")
        if len(f) != len(names):
            continue
        sq, pr = f[names.index("square")].strip(" "), f[names.index("price")].strip(" ")
        if DECIMAL.fullmatch(sq) and DECIMAL.fullmatch(pr):
            out[i] = (float(sq), float(pr))
    return out


value = st.sampled_from(["82.5", " 90 ", "63,9", "n/a", "", "0", "-1.5", "310"])
house_lines = st.tuples(
    st.permutations(["district", "square", "rooms", "price"]),
    st.lists(st.lists(value, min_size=2, max_size=5).map(";".join), min_size=30, max_size=60),
).map(lambda t: [";".join(t[0])] + t[1] + [" " + ";".join(t[0]) + " "])
