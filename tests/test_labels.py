"""The label-file parser, code classification and successor chains on a
hand-written format file with every irregular form."""

from __future__ import annotations

from arrivals_engine.sources import classify_codes, parse_format_labels, resolve_port_successors

# A small made-up format file: comments with quotes and '=', doubled quotes,
# padded and zero-led codes, tabs, ';' inside labels, on an entry's line and
# on a line of its own, quoted codes in a format without '$'.
LABEL_TEXT = "\r\n".join(
    [
        "libname library 'Your file location' ;",
        "proc format library=library ;",
        "/* I94CIT - codes; 'quoted' = words */",
        "  value i94cntyl",
        "   101 =  'ALPHA'",
        "    102 =  'INVALID: BETA '",
        "   103 =  'Collapsed Gamma (should not show)'",
        "   104 =  'No Country Code (104)' ;",
        "",
        "  value $i94prtl",
        "   'AAA ' \t=\t'ALPHA TOWN, XX         '",
        "   'BBB'\t=\t'O''HARA; NORTH = SIDE, YY'",
        "   '007'\t=\t'ZERO SEVEN, XX'",
        "   'CCC'\t=\t'Collapsed (BBB) 06/15'",
        "   'DDD'\t=\t'Collapsed (CCC) 06/15'",
        "   'EEE'\t=\t'Collapsed into alpha town, xx'",
        "   'FFF'\t=\t'Collapsed (GGG) 06/15'",
        "   'GGG'\t=\t'Collapsed (FFF) 06/15'",
        "   'HHH'\t=\t'Collapsed (ZZZ) 06/15'",
        "   'XXX'\t=\t'NOT REPORTED'",
        "   'JJJ'\t=\t'No PORT Code (JJJ)'",
        ";",
        "value i94addrl",
        "\t'XX'='EX STATE'",
        "\t'99'='All Other Codes' ;",
        "/* I94VISA - Visa codes:",
        "   1 = Business",
        "*/",
        "run ;",
    ]
)


def labels_df(spark):
    return spark.createDataFrame([("labels.sas", LABEL_TEXT)], "file_name string, body string")


def test_parse_every_form(spark):
    rows = {(r.format_name, r.code): r.label for r in parse_format_labels(labels_df(spark)).collect()}
    assert rows[("i94cntyl", "102")] == "INVALID: BETA"
    assert rows[("i94prtl", "AAA")] == "ALPHA TOWN, XX"
    assert rows[("i94prtl", "BBB")] == "O'HARA; NORTH = SIDE, YY"
    assert rows[("i94prtl", "007")] == "ZERO SEVEN, XX"
    assert rows[("i94addrl", "XX")] == "EX STATE"
    assert rows[("i94addrl", "99")] == "All Other Codes"
    assert len([k for k in rows if k[0] == "i94cntyl"]) == 4
    assert len([k for k in rows if k[0] == "i94prtl"]) == 11
    assert not any(fmt.lower().startswith("i94visa") for fmt, _ in rows)


def test_classify_and_successors(spark):
    classified = classify_codes(parse_format_labels(labels_df(spark)))
    status = {(r.format_name, r.code): (r.status, r.successor) for r in classified.collect()}
    assert status[("i94cntyl", "101")] == ("valid", None)
    assert status[("i94cntyl", "102")] == ("invalid", None)
    assert status[("i94cntyl", "103")] == ("collapsed", None)
    assert status[("i94cntyl", "104")] == ("unassigned", None)
    assert status[("i94prtl", "CCC")] == ("collapsed", "BBB")
    assert status[("i94prtl", "EEE")] == ("collapsed", "AAA")
    assert status[("i94prtl", "XXX")] == ("unknown", None)
    assert status[("i94prtl", "JJJ")] == ("unassigned", None)

    chains = {r.code: (r.final_code, r.hops, r.resolved) for r in resolve_port_successors(classified).collect()}
    assert chains["DDD"] == ("BBB", 2, True)
    assert chains["CCC"] == ("BBB", 1, True)
    assert chains["EEE"] == ("AAA", 1, True)
    assert chains["FFF"] == (None, None, False)
    assert chains["GGG"] == (None, None, False)
    assert chains["HHH"] == ("HHH", 0, False)
    assert chains["AAA"] == ("AAA", 0, True)
    assert chains["XXX"] == ("XXX", 0, False)
