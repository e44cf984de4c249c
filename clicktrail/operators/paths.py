"""Session order: each action's position in its session and the page it leads to.

A session is every row sharing `session_id`, ordered by `action_time` compared
as text, then by `seq` (the log position).  Its k rows give k - 1 transitions,
one from each row to the next, whatever the action of either row.

A plain window over `session_id` would send a whole session to one task, and
one session (a crawler, say) may hold a large share of the log.  So the order
is computed in two levels.  Rows are first split into chunks of one session
and one minute of `action_time`, and numbered inside each chunk.  A small table
of one row per chunk (its size and first page, summarised from the numbered
rows without another shuffle of them) is then ordered per session,
which yields each chunk's offset in its session and the first page of the
next chunk.  The one row per chunk that has no successor inside its chunk
takes that next chunk's first page.  The per-session table grows with the
number of minutes a session spans, not with the number of its actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# `action_time` is `YYYY-MM-DD HH:MM:SS`; its first 16 characters name the minute.
MINUTE_CHARS = 16


def next_actions(actions: DataFrame, keep: Sequence[str] = (), chunk_chars: int = MINUTE_CHARS) -> DataFrame:
    """Every action row with `step`, its 1-based position in its session, and
    `to_page`, the page of the session's next row (NULL for the last row,
    which has `is_last` set, and where that page is NULL).

    Output columns: `session_id`, `step`, `seq`, `action_time`, `page_id`,
    `to_page`, `is_last` and the columns in `keep`.  Rows equal in `action_time` are
    ordered by `seq`; identical repeated rows are interchangeable.
    """
    cols = ["session_id", "action_time", "seq", "page_id", *[c for c in keep if c not in ("session_id", "action_time", "seq", "page_id")]]
    # The chunk key is never NULL, so both uses of the windowed rows below plan
    # to the same exchange and Spark shuffles the rows once.
    chunk = F.coalesce(F.substring("action_time", 1, chunk_chars), F.lit(""))
    # Nor is the session key, so rows without a session id share one session.
    session = F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit(""))
    base = actions.select(*cols, session.alias("_session"), chunk.alias("_chunk"))
    in_chunk = Window.partitionBy("_session", "_chunk").orderBy("action_time", "seq")
    rows = base.withColumns(
        {
            "_pos": F.row_number().over(in_chunk),
            "_next": F.lead("page_id").over(in_chunk),
        }
    )
    # Summarised from the windowed rows, which are already partitioned by chunk,
    # so this aggregate adds no shuffle.
    chunks = rows.groupBy("_session", "_chunk").agg(
        F.count("*").alias("_size"),
        F.max(F.when(F.col("_pos") == 1, F.col("page_id"))).alias("_first_page"),
    )
    by_session = Window.partitionBy("_session").orderBy("_chunk")
    chunks = chunks.select(
        "_session",
        "_chunk",
        F.coalesce(
            F.sum("_size").over(by_session.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        "_size",
        F.lead("_first_page").over(by_session).alias("_next_chunk_page"),
        F.lead("_chunk").over(by_session).isNull().alias("_last_chunk"),
    )
    joined = rows.join(chunks, ["_session", "_chunk"])
    return joined.select(
        "session_id",
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("step"),
        "seq",
        "action_time",
        "page_id",
        F.when(F.col("_pos") < F.col("_size"), F.col("_next")).otherwise(F.col("_next_chunk_page")).alias("to_page"),
        (F.col("_last_chunk") & (F.col("_pos") == F.col("_size"))).alias("is_last"),
        *cols[4:],
    )


def session_steps(actions: DataFrame) -> DataFrame:
    """Every row with its 1-based position in its session."""
    return next_actions(actions).select("session_id", "step", "seq", "page_id", "action_time")


def page_transitions(actions: DataFrame) -> DataFrame:
    """One row per transition: a row that has a next row in its session, with
    the source row's step, its page and the next row's page."""
    return (
        next_actions(actions)
        .where(~F.col("is_last"))
        .select("session_id", "step", F.col("page_id").alias("from_page"), "to_page")
    )


def page_pair_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per `(from_page, to_page)` within each group of `by`, where `to_page`
    is NULL for a session's last row.

    This small table holds both halves of a conversion rate: summing over
    `to_page` gives a page's views (every row on it), and the rows with a
    `to_page` are the transition counts.  One scan of the log serves both.
    """
    steps = next_actions(actions, keep=tuple(by))
    return steps.groupBy(*by, F.col("page_id").alias("from_page"), "to_page").agg(F.count("*").alias("rows"))


def with_views(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds `views` (rows on `from_page`) and keeps only real transitions."""
    per_page = Window.partitionBy(*by, "from_page")
    return (
        pairs.withColumn("views", F.sum("rows").over(per_page))
        .where(F.col("to_page").isNotNull())
        .withColumnRenamed("rows", "transitions")
    )


def transition_counts(actions: DataFrame) -> DataFrame:
    """Transitions per `(from_page, to_page)` over the whole log."""
    return page_transitions(actions).groupBy("from_page", "to_page").agg(F.count("*").alias("transitions"))


def page_transition_matrix(actions: DataFrame) -> DataFrame:
    """Every observed transition with its count, its source page's views and the rate."""
    rates = with_views(page_pair_counts(actions))
    return rates.select(
        "from_page", "to_page", "transitions", "views", (F.col("transitions") / F.col("views")).alias("rate")
    )


def page_exit_rates(actions: DataFrame) -> DataFrame:
    """Per page: rows on it, rows that end their session, and their ratio."""
    per_page = next_actions(actions).groupBy("page_id").agg(
        F.count("*").alias("views"), F.count_if("is_last").alias("exits"))
    return per_page.withColumn("exit_rate", F.col("exits") / F.col("views"))


def next_actions_cte(source: str = "visit_actions", order: str = "action_time, seq") -> str:
    """DuckDB CTE `next_actions`: each row's step and next page in its session."""
    return f"""
next_actions AS (
  SELECT *,
    row_number() OVER (PARTITION BY session_id ORDER BY {order}) AS step,
    lead(page_id) OVER (PARTITION BY session_id ORDER BY {order}) AS to_page
  FROM {source}
)
"""


NEXT_ACTIONS_CTE = next_actions_cte()

SESSION_STEPS_SQL = "WITH " + NEXT_ACTIONS_CTE + " SELECT session_id, step, seq, page_id, action_time FROM next_actions"

PAGE_TRANSITIONS_SQL = "WITH " + NEXT_ACTIONS_CTE + """
SELECT session_id, step, page_id AS from_page, to_page FROM next_actions WHERE to_page IS NOT NULL
"""

TRANSITION_COUNTS_SQL = "WITH " + NEXT_ACTIONS_CTE + """
SELECT page_id AS from_page, to_page, count(*) AS transitions
FROM next_actions WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_TRANSITION_MATRIX_SQL = "WITH " + NEXT_ACTIONS_CTE + """,
views AS (SELECT page_id, count(*) AS views FROM visit_actions GROUP BY 1)
SELECT t.page_id AS from_page, t.to_page, count(*) AS transitions, any_value(v.views) AS views,
  count(*) / any_value(v.views) AS rate
FROM next_actions t JOIN views v ON v.page_id = t.page_id
WHERE t.to_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_EXIT_RATES_SQL = "WITH " + NEXT_ACTIONS_CTE + """
SELECT page_id, count(*) AS views, count(*) FILTER (WHERE to_page IS NULL) AS exits,
  count(*) FILTER (WHERE to_page IS NULL) / count(*) AS exit_rate
FROM next_actions GROUP BY page_id
"""
