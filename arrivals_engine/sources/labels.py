"""Code-label files: SAS ``PROC FORMAT`` text to ``(format_name, code, label)``.

The parse runs as Spark expressions on each file's text: comments are blanked,
value blocks are cut out with a quote-aware pattern (a ';' or '=' inside a
quoted label does not end anything), and entries are cut out of each block.
Possessive quantifiers keep the Java regex engine from deep backtracking on
long blocks.  Each file is one row, so many files parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.workspace import checkpointed

# A comment, from /* to the next */, quotes and '=' inside included.
_COMMENT = r"(?s)/\*.*?\*/"
# A quoted SAS string: doubled quotes stand for one quote.
_QUOTED = r"'(?:[^']|'')*+'"
# value [$]name <entries> ;   -- entries may hold quoted ';' and '='.
_BLOCK = r"(?i)\bvalue\s+\$?([A-Za-z_][A-Za-z0-9_]*)((?:" + _QUOTED + r"|[^';]++)*+);"
# code = 'label', the code quoted or bare.
_ENTRY = r"(" + _QUOTED + r"|[^\s=';]++)\s*+=\s*+'((?:[^']|'')*+)'"

_WS_TRIM = r"^\s+|\s+$"

FORMAT_COUNTRY = "i94cntyl"
FORMAT_PORT = "i94prtl"
FORMAT_MODE = "i94model"
FORMAT_STATE = "i94addrl"

# Port codes that stand for an unknown or unidentified place of entry.
UNKNOWN_PORT_CODES = ["XXX", "888", "UNK"]


def parse_format_labels(label_files: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse label text into one row per entry: ``format_name, code, label``.

    Codes lose their quotes and surrounding white space but keep leading zeros
    and case; labels read a doubled quote as one and lose surrounding white
    space (CRLF and tabs count as white space).
    """
    text = F.regexp_replace(F.col(body_col), _COMMENT, " ")
    blocks = label_files.select(
        F.regexp_extract_all(text, F.lit(_BLOCK), 1).alias("names"),
        F.regexp_extract_all(text, F.lit(_BLOCK), 2).alias("bodies"),
    ).select(F.explode(F.arrays_zip("names", "bodies")).alias("b"))
    entries = blocks.select(
        F.col("b.names").alias("format_name"),
        F.regexp_extract_all(F.col("b.bodies"), F.lit(_ENTRY), 1).alias("codes"),
        F.regexp_extract_all(F.col("b.bodies"), F.lit(_ENTRY), 2).alias("labels"),
    ).select("format_name", F.explode(F.arrays_zip("codes", "labels")).alias("e"))
    raw_code = F.regexp_replace(F.col("e.codes"), _WS_TRIM, "")
    quoted = raw_code.startswith("'")
    code = F.when(
        quoted,
        F.regexp_replace(F.regexp_replace(raw_code, r"^'|'$", ""), "''", "'"),
    ).otherwise(raw_code)
    label = F.regexp_replace(F.regexp_replace(F.col("e.labels"), "''", "'"), _WS_TRIM, "")
    return entries.select(
        "format_name",
        F.regexp_replace(code, _WS_TRIM, "").alias("code"),
        label.alias("label"),
    )


def classify_codes(labels: DataFrame) -> DataFrame:
    """Status of each country and port code, and the successor of collapsed ports.

    status: 'invalid' (label starts with INVALID), 'collapsed' (Collapsed),
    'unassigned' (No Country Code / No PORT Code), 'unknown' (ports XXX, 888,
    UNK), else 'valid'.  A collapsed port's successor is the code in
    'Collapsed (ABC) ...', or for 'Collapsed into PLACE' the smallest valid port
    code whose label equals PLACE ignoring case.
    """
    rows = labels.where(F.col("format_name").isin(FORMAT_COUNTRY, FORMAT_PORT))
    lab = F.col("label")
    is_port = F.col("format_name") == FORMAT_PORT
    status = (
        F.when(lab.startswith("INVALID"), "invalid")
        .when(lab.startswith("Collapsed"), "collapsed")
        .when(lab.startswith("No Country Code") | lab.startswith("No PORT Code"), "unassigned")
        .when(is_port & F.col("code").isin(*UNKNOWN_PORT_CODES), "unknown")
        .otherwise("valid")
    )
    classified = rows.withColumn("status", status)
    paren_code = F.regexp_extract(lab, r"^Collapsed\s*\(\s*([^)]*?)\s*\)", 1)
    into_place = F.regexp_extract(lab, r"^Collapsed into\s+(.*)$", 1)
    collapsed_port = is_port & (F.col("status") == "collapsed")
    classified = classified.withColumn(
        "_paren", F.when(collapsed_port & (paren_code != ""), paren_code)
    ).withColumn(
        "_place", F.when(collapsed_port & (paren_code == "") & (into_place != ""), F.lower(F.trim(into_place)))
    )
    # Valid ports by lower-cased label; the code list is small, one row per label.
    valid_by_label = (
        classified.where(is_port & (F.col("status") == "valid"))
        .groupBy(F.lower(F.trim(lab)).alias("_place"))
        .agg(F.min("code").alias("_by_label"))
    )
    joined = classified.join(valid_by_label, "_place", "left")
    return joined.select(
        "format_name",
        "code",
        "label",
        "status",
        F.coalesce(F.col("_paren"), F.col("_by_label")).alias("successor"),
    )


def resolve_port_successors(classified: DataFrame) -> DataFrame:
    """Follow collapsed port codes to their final replacement.

    Steps from a code to its successor while the current code is collapsed and
    its successor is a listed port.  ``hops`` counts the steps; a chain that
    returns to a visited code yields null ``final_code`` and ``hops``.
    ``resolved`` is true when the final code is valid.

    Each step is one join with the code list; the loop ends when no
    chain can advance, so the number of jobs is the longest chain plus one.
    """
    ports = classified.where(F.col("format_name") == FORMAT_PORT).select("code", "status", "successor")
    listed = ports.select(F.col("code").alias("successor")).distinct().withColumn("_listed", F.lit(True))
    step = (
        ports.join(listed, "successor", "left")
        .select(
            F.col("code").alias("cur"),
            F.when((F.col("status") == "collapsed") & F.col("_listed"), F.col("successor")).alias("nxt"),
            F.col("status").alias("cur_status"),
        )
    )
    step = bounded_broadcast(step)
    state = ports.select(
        "code",
        F.col("code").alias("cur"),
        F.lit(0).alias("hops"),
        F.array(F.col("code")).alias("visited"),
        F.lit(False).alias("cycle"),
        F.lit(False).alias("done"),
    )
    while True:
        j = state.join(step.select("cur", "nxt"), "cur", "left")
        advance = (~F.col("done")) & F.col("nxt").isNotNull()
        loops = advance & F.array_contains(F.col("visited"), F.col("nxt"))
        state = checkpointed(j.select(
            "code",
            F.when(advance & ~loops, F.col("nxt")).otherwise(F.col("cur")).alias("cur"),
            F.when(advance & ~loops, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(advance & ~loops, F.concat(F.col("visited"), F.array(F.col("nxt")))).otherwise(F.col("visited")).alias("visited"),
            (F.col("cycle") | loops).alias("cycle"),
            (F.col("done") | ~advance | loops).alias("done"),
        ))
        if state.where(~F.col("done")).isEmpty():
            break
    final = state.join(step.select("cur", "cur_status"), "cur", "left")
    return final.select(
        "code",
        F.when(~F.col("cycle"), F.col("cur")).alias("final_code"),
        F.when(~F.col("cycle"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("cycle") & (F.col("cur_status") == "valid")).alias("resolved"),
    )


# Reference SQL (DuckDB dialect, RE2 patterns) for the label parse above.
FORMAT_LABELS_SQL = r"""
WITH clean AS (
  SELECT regexp_replace(body, '(?s)/\*.*?\*/', ' ', 'g') AS t FROM label_files
), blocks AS (
  SELECT
    unnest(regexp_extract_all(t, '(?i)\bvalue\s+\$?([A-Za-z_][A-Za-z0-9_]*)((?:''(?:[^'']|'''')*''|[^'';])*);', 1)) AS format_name,
    unnest(regexp_extract_all(t, '(?i)\bvalue\s+\$?([A-Za-z_][A-Za-z0-9_]*)((?:''(?:[^'']|'''')*''|[^'';])*);', 2)) AS body
  FROM clean
), entries AS (
  SELECT format_name,
    unnest(regexp_extract_all(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''', 1)) AS raw_code,
    unnest(regexp_extract_all(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''', 2)) AS raw_label
  FROM blocks
)
SELECT format_name,
  regexp_replace(
    CASE WHEN regexp_replace(raw_code, '^\s+|\s+$', '', 'g') LIKE '''%'
         THEN replace(regexp_replace(regexp_replace(raw_code, '^\s+|\s+$', '', 'g'), '^''|''$', '', 'g'), '''''', '''')
         ELSE raw_code END,
    '^\s+|\s+$', '', 'g') AS code,
  regexp_replace(replace(raw_label, '''''', ''''), '^\s+|\s+$', '', 'g') AS label
FROM entries
"""

CLASSIFIED_CODES_SQL = rf"""
WITH e AS ({FORMAT_LABELS_SQL}),
c AS (
  SELECT format_name, code, label,
    CASE WHEN label LIKE 'INVALID%' THEN 'invalid'
         WHEN label LIKE 'Collapsed%' THEN 'collapsed'
         WHEN label LIKE 'No Country Code%' OR label LIKE 'No PORT Code%' THEN 'unassigned'
         WHEN format_name = 'i94prtl' AND code IN ('XXX', '888', 'UNK') THEN 'unknown'
         ELSE 'valid' END AS status
  FROM e WHERE format_name IN ('i94cntyl', 'i94prtl')
),
by_place AS (
  SELECT lower(trim(label)) AS place, min(code) AS code FROM c
  WHERE format_name = 'i94prtl' AND status = 'valid' GROUP BY 1
),
s AS (
  SELECT c.*,
    nullif(regexp_extract(label, '^Collapsed\s*\(\s*([^)]*?)\s*\)', 1), '') AS paren,
    nullif(lower(trim(regexp_extract(label, '^Collapsed into\s+(.*)$', 1))), '') AS place
  FROM c
)
SELECT s.format_name, s.code, s.label, s.status,
  CASE WHEN s.format_name = 'i94prtl' AND s.status = 'collapsed' THEN coalesce(s.paren, b.code) END AS successor
FROM s LEFT JOIN by_place b ON s.paren IS NULL AND b.place = s.place
"""

PORT_SUCCESSORS_SQL = f"""
WITH RECURSIVE ports AS (SELECT * FROM ({CLASSIFIED_CODES_SQL}) WHERE format_name = 'i94prtl'),
step AS (
  SELECT p.code, p.status,
    CASE WHEN p.status = 'collapsed' AND p.successor IN (SELECT code FROM ports) THEN p.successor END AS nxt
  FROM ports p
),
walk(code, cur, hops, visited, cyc) AS (
  SELECT code, code, 0, [code], false FROM step
  UNION ALL
  SELECT w.code, s.nxt, w.hops + 1, list_append(w.visited, s.nxt), list_contains(w.visited, s.nxt)
  FROM walk w JOIN step s ON s.code = w.cur
  WHERE s.nxt IS NOT NULL AND NOT w.cyc
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY hops DESC) AS rn FROM walk) WHERE rn = 1)
SELECT l.code,
  CASE WHEN NOT l.cyc THEN l.cur END AS final_code,
  CASE WHEN NOT l.cyc THEN CAST(l.hops AS INTEGER) END AS hops,
  (NOT l.cyc AND s.status = 'valid') AS resolved
FROM last l LEFT JOIN step s ON s.code = l.cur
"""
