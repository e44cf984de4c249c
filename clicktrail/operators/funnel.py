"""Page funnels and their single-hop conversion rates.

A funnel is an ordered list of pages p1..pk.  Its steps are the distinct
adjacent pairs (p_i, p_i+1), each independent of the others: the rate of
a->b is the share of rows on page a whose next row in the session is on page
b.  Pages are never filtered before the pairing, so a detour 1,9,2 holds no
1->2, and a page's views count all its rows, a session's last row included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.fields import percent_text, strict_long
from clicktrail.operators.paths import NEXT_ACTIONS_CTE, next_actions_cte, page_pair_counts, page_transitions, with_views

DEFAULT_FUNNEL = (1, 2, 3, 4, 5, 6, 7, 8)

STEP_SCHEMA = T.StructType(
    [T.StructField("from_page", T.LongType(), False), T.StructField("to_page", T.LongType(), False)]
)

_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1


def parse_funnel(pages: str | Sequence[int]) -> tuple[int, ...]:
    """Funnel pages from a sequence of ints or a comma list such as `1,2,3`.

    Entries of a comma list must be an optional sign and ASCII digits within the
    64-bit range; anything else raises `ValueError`.
    """
    if isinstance(pages, str):
        entries = pages.split(",")
        values = []
        for entry in entries:
            body = entry[1:] if entry[:1] in ("+", "-") else entry
            if not body or not body.isascii() or not body.isdigit():
                raise ValueError(f"not a page id: {entry!r} in funnel {pages!r}")
            values.append(int(entry))
        pages = values
    result = tuple(int(p) for p in pages)
    for p in result:
        if not _INT64_MIN <= p <= _INT64_MAX:
            raise ValueError(f"page id out of range: {p}")
    return result


def step_pairs(pages: str | Sequence[int]) -> list[tuple[int, int]]:
    """Distinct adjacent pairs of a funnel in order of first occurrence."""
    p = parse_funnel(pages)
    return list(dict.fromkeys(zip(p[:-1], p[1:])))


def step_frame(spark: SparkSession, pages: str | Sequence[int]) -> DataFrame:
    """The steps of one funnel as a small `(from_page, to_page)` DataFrame."""
    return spark.createDataFrame(step_pairs(pages), STEP_SCHEMA)


def funnel_sources(pages: str | Sequence[int]) -> list[int]:
    """The pages p1..p(k-1) that start a step; none for a one-page funnel."""
    p = parse_funnel(pages)
    return list(dict.fromkeys(p[:-1]))


def _page_list(text: str | Column) -> Column:
    entries = F.split(F.col(text) if isinstance(text, str) else text, ",", -1)
    return F.transform(entries, lambda e: strict_long(e))


def funnel_validity(funnels: DataFrame) -> DataFrame:
    """Each funnel with `page_list` (its pages as BIGINTs) and `valid`.

    A pages text is valid when every comma-separated entry is an optional sign
    and ASCII digits within the 64-bit range (`+4` and `05` are 4 and 5);
    blanks, empty entries and other text make it invalid.
    """
    pages = _page_list("pages")
    return funnels.select(
        "funnel_id",
        "funnel_name",
        "pages",
        pages.alias("page_list"),
        F.forall(pages, lambda p: p.isNotNull()).alias("valid"),
    )


def invalid_funnels(funnels: DataFrame) -> DataFrame:
    """The funnels whose pages text is not a list of page ids, with `bad_entries`,
    the entries that are none, as written."""
    bad = F.filter(F.split("pages", ",", -1), lambda e: strict_long(e).isNull())
    return funnel_validity(funnels).where(~F.col("valid")).select(
        "funnel_id", "funnel_name", "pages", bad.alias("bad_entries"))


INVALID_FUNNELS_SQL = """
SELECT * FROM (
  SELECT funnel_id, funnel_name, pages,
    list_filter(string_split(pages, ','),
      lambda e: NOT regexp_full_match(e, '[+-]?[0-9]+') OR TRY_CAST(ltrim(e, '+') AS BIGINT) IS NULL) AS bad_entries
  FROM page_funnels
) WHERE len(bad_entries) > 0
"""


def funnel_steps(funnels: DataFrame) -> DataFrame:
    """Every valid funnel expanded into its numbered steps.

    One row per distinct adjacent pair, in order of first occurrence, with
    `step_no` 1, 2, ...  One-page and invalid funnels give no rows.  All of it
    runs as array expressions on each funnel row.
    """
    checked = funnel_validity(funnels).where(F.col("valid"))
    p = F.col("page_list")
    k = F.size(p)
    pairs = F.array_distinct(
        F.arrays_zip(
            F.slice(p, 1, F.greatest(k - 1, F.lit(0))).alias("from_page"),
            F.slice(p, 2, F.greatest(k - 1, F.lit(0))).alias("to_page"),
        )
    )
    steps = checked.where(k >= 2).select("funnel_id", F.posexplode(pairs).alias("pos", "pair"))
    return steps.select(
        "funnel_id",
        (F.col("pos") + 1).cast("bigint").alias("step_no"),
        F.col("pair.from_page").alias("from_page"),
        F.col("pair.to_page").alias("to_page"),
    )


def funnel_page_actions(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Rows on a page that starts a step of the funnel (pushed down to the scan)."""
    sources = funnel_sources(pages)
    return actions.where(F.col("page_id").isin(sources)).select("seq", "session_id", "page_id")


def page_views(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Rows per page that starts a funnel step: the conversion denominators."""
    return (
        funnel_page_actions(actions, pages)
        .groupBy("page_id")
        .agg(F.count("*").alias("views"))
    )


def funnel_transitions(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """The transitions that are steps of the funnel."""
    steps = F.broadcast(step_frame(actions.sparkSession, pages))
    return page_transitions(actions).join(steps, ["from_page", "to_page"], "left_semi").select(
        "session_id", "step", "from_page", "to_page"
    )


def _rates(counted: DataFrame) -> DataFrame:
    return counted.withColumn("rate", F.col("transitions") / F.col("views"))


def conversion_rates(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Each occurring step with its transitions, its source page's views and the rate.

    One scan: the per-pair counts (with a NULL next page for a session's last
    row) give both the views and the transitions; the steps are joined last.
    Steps that never occur are absent.
    """
    steps = F.broadcast(step_frame(actions.sparkSession, pages))
    counted = with_views(page_pair_counts(actions)).join(steps, ["from_page", "to_page"], "left_semi")
    return _rates(counted).select("from_page", "to_page", "transitions", "views", "rate")


def with_flow(rates: DataFrame) -> DataFrame:
    """Adds the `a->b` label and the rate printed as a percentage."""
    return rates.withColumns(
        {
            "flow": F.concat_ws("->", F.col("from_page").cast("string"), F.col("to_page").cast("string")),
            "rate_pct": percent_text("rate"),
        }
    )


CONVERSION_COLUMNS = ("flow", "from_page", "to_page", "transitions", "views", "rate", "rate_pct")


def page_conversion(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Single-hop conversion rate of each step of a page funnel."""
    return with_flow(conversion_rates(actions, pages)).select(*CONVERSION_COLUMNS)


def page_conversion_composed(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """The same answer as `page_conversion`, composed from the separate
    denominator and numerator jobs (two scans); kept as a cross-check."""
    steps = F.broadcast(step_frame(actions.sparkSession, pages))
    numerators = (
        page_transitions(actions)
        .join(steps, ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("transitions"))
    )
    views = page_views(actions, pages).withColumnRenamed("page_id", "from_page")
    return with_flow(_rates(numerators.join(views, "from_page"))).select(*CONVERSION_COLUMNS)


def page_conversion_per_day(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Funnel conversion per log date: sessions span the whole log, and a
    transition and a view belong to the date of their source row."""
    steps = F.broadcast(step_frame(actions.sparkSession, pages))
    counted = with_views(page_pair_counts(actions, by=("date",)), by=("date",)).join(
        steps, ["from_page", "to_page"], "left_semi"
    )
    return with_flow(_rates(counted)).select("date", *CONVERSION_COLUMNS)


def page_conversion_per_funnel(actions: DataFrame, funnels: DataFrame) -> DataFrame:
    """Conversion rates of every valid funnel of a funnel table, from one scan
    of the actions: the pair counts are computed once and joined to all steps."""
    steps = funnel_steps(funnels).select("funnel_id", "from_page", "to_page").distinct()
    counted = with_views(page_pair_counts(actions)).join(steps, ["from_page", "to_page"])
    return with_flow(_rates(counted)).select("funnel_id", *CONVERSION_COLUMNS)


STEPS_1_TO_8 = "(VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8)) AS s(from_page, to_page)"

PERCENT_SQL = "regexp_replace(printf('%.2f', {rate} * 100), '^0', '') || '%'"

FUNNEL_PAGE_ACTIONS_SQL = "SELECT seq, session_id, page_id FROM visit_actions WHERE page_id BETWEEN 1 AND 7"

PAGE_VIEWS_SQL = "SELECT page_id, count(*) AS views FROM visit_actions WHERE page_id BETWEEN 1 AND 7 GROUP BY 1"

FUNNEL_TRANSITIONS_SQL = "WITH " + NEXT_ACTIONS_CTE + """
SELECT session_id, step, page_id AS from_page, to_page FROM next_actions
WHERE to_page IS NOT NULL AND to_page = page_id + 1 AND page_id BETWEEN 1 AND 7
"""

def conversion_rates_cte(source: str = "visit_actions", order: str = "action_time, seq") -> str:
    """DuckDB CTEs up to `rates`: the funnel 1..8 steps with counts and rates."""
    return next_actions_cte(source, order) + """,
views AS (SELECT page_id, count(*) AS views FROM """ + source + """ GROUP BY 1),
rates AS (
  SELECT t.page_id AS from_page, t.to_page, count(*) AS transitions, any_value(v.views) AS views,
    count(*) / any_value(v.views) AS rate
  FROM next_actions t JOIN views v ON v.page_id = t.page_id
  JOIN """ + STEPS_1_TO_8 + """ ON s.from_page = t.page_id AND s.to_page = t.to_page
  GROUP BY 1, 2
)
"""


def conversion_sql(source: str = "visit_actions", order: str = "action_time, seq") -> str:
    """The body (after `WITH`) of a DuckDB statement of `page_conversion`."""
    return conversion_rates_cte(source, order) + """
SELECT from_page || '->' || to_page AS flow, from_page, to_page, transitions, views, rate,
  """ + PERCENT_SQL.format(rate="rate") + """ AS rate_pct
FROM rates
"""


CONVERSION_RATES_SQL = "WITH " + conversion_rates_cte() + " SELECT * FROM rates"

PAGE_CONVERSION_SQL = "WITH " + conversion_sql()

PAGE_CONVERSION_PER_DAY_SQL = "WITH " + NEXT_ACTIONS_CTE + """,
views AS (SELECT date, page_id, count(*) AS views FROM visit_actions GROUP BY 1, 2),
rates AS (
  SELECT t.date, t.page_id AS from_page, t.to_page, count(*) AS transitions, any_value(v.views) AS views,
    count(*) / any_value(v.views) AS rate
  FROM next_actions t JOIN views v ON v.page_id = t.page_id AND v.date = t.date
  JOIN """ + STEPS_1_TO_8 + """ ON s.from_page = t.page_id AND s.to_page = t.to_page
  GROUP BY 1, 2, 3
)
SELECT date, from_page || '->' || to_page AS flow, from_page, to_page, transitions, views, rate,
  """ + PERCENT_SQL.format(rate="rate") + """ AS rate_pct
FROM rates
"""

FUNNEL_STEPS_CTE = """
funnel_entries AS (
  SELECT funnel_id, string_split(pages, ',') AS entries FROM page_funnels
),
funnel_lists AS (
  SELECT funnel_id,
    list_transform(entries, lambda e: CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS BIGINT) END) AS p
  FROM funnel_entries
),
valid_funnels AS (
  SELECT funnel_id, p FROM funnel_lists WHERE list_bool_and(list_transform(p, lambda x: x IS NOT NULL))
),
pairs AS (
  SELECT funnel_id, i, p[i] AS from_page, p[i + 1] AS to_page
  FROM valid_funnels, range(1, len(p)) AS r(i)
),
funnel_steps AS (
  SELECT funnel_id, row_number() OVER (PARTITION BY funnel_id ORDER BY first_i) AS step_no, from_page, to_page
  FROM (SELECT funnel_id, from_page, to_page, min(i) AS first_i FROM pairs GROUP BY 1, 2, 3)
)
"""

FUNNEL_STEPS_SQL = "WITH " + FUNNEL_STEPS_CTE + " SELECT funnel_id, step_no, from_page, to_page FROM funnel_steps"

PAGE_CONVERSION_PER_FUNNEL_SQL = "WITH " + NEXT_ACTIONS_CTE + ", " + FUNNEL_STEPS_CTE + """,
views AS (SELECT page_id, count(*) AS views FROM visit_actions GROUP BY 1),
counts AS (
  SELECT t.page_id AS from_page, t.to_page, count(*) AS transitions, any_value(v.views) AS views
  FROM next_actions t JOIN views v ON v.page_id = t.page_id
  WHERE t.to_page IS NOT NULL GROUP BY 1, 2
)
SELECT f.funnel_id, c.from_page || '->' || c.to_page AS flow, c.from_page, c.to_page, c.transitions, c.views,
  c.transitions / c.views AS rate,
  """ + PERCENT_SQL.format(rate="(c.transitions / c.views)") + """ AS rate_pct
FROM counts c JOIN (SELECT DISTINCT funnel_id, from_page, to_page FROM funnel_steps) f
  ON f.from_page = c.from_page AND f.to_page = c.to_page
"""
