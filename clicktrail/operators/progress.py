"""How far sessions get along a funnel of pages, and along the way from click to payment.

Both are computed without gathering a session in one task, as one session may
hold a large share of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.actions import CLICK, ORDER, PAY, category_events
from clicktrail.operators.funnel import DEFAULT_FUNNEL, parse_funnel
from clicktrail.operators.paths import MINUTE_CHARS, next_actions

# A funnel's pages are kept as the bits of one number.
MAX_FUNNEL_PAGES = 62


def lowest_ones(bits: Column) -> Column:
    """How many of the lowest bits are set without a gap."""
    return F.bit_count(F.shiftright(bits.bitwiseXOR(bits + 1), 1)).cast("bigint")


def session_depths(actions: DataFrame, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Per session, the greatest d for which d adjacent rows are on the funnel's first d pages, in order.

    A row at position s of its session that is on the funnel's page number i
    belongs to the walk that starts at position s - i.  So the rows of a walk
    find each other by session and start, wherever the session's rows lie, and
    the walk is as deep as its page numbers have no gap.  Sessions that never
    enter the funnel have depth 0; rows without a session id share one session.
    """
    funnel = parse_funnel(pages)
    if not 1 <= len(funnel) <= MAX_FUNNEL_PAGES:
        raise ValueError(f"a funnel needs 1 to {MAX_FUNNEL_PAGES} pages")
    numbers = F.array(*[F.when(F.col("page_id") == page, F.lit(i)) for i, page in enumerate(funnel)])
    steps = next_actions(actions).select("session_id", "step", F.explode_outer(
        # Rows off the funnel share one row per session after the first aggregate.
        F.array_compact(numbers)).alias("number"))
    walks = steps.groupBy("session_id", (F.col("step") - F.col("number")).alias("start")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number"))).alias("met"))
    return walks.groupBy("session_id").agg(F.max(F.coalesce(lowest_ones(F.col("met")), F.lit(0))).alias("depth"))


def sessions_reaching(depths: DataFrame, deepest: int) -> DataFrame:
    """For every depth from 0 to `deepest`, how many sessions get at least so far, none included."""
    levels = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("depth"))).alias("depth")
    # Few rows: one for each depth that occurs.
    reached = depths.groupBy("depth").agg(F.count("*").alias("n")).select(levels, "n")
    counts = reached.groupBy("depth").agg(F.sum("n").alias("n"))
    every = depths.sparkSession.range(deepest + 1).select(F.col("id").alias("depth"))
    return every.join(counts, "depth", "left").select("depth", F.coalesce("n", F.lit(0)).alias("sessions_reaching"))


SESSION_FUNNEL_PROGRESS_SQL = """
WITH steps AS (
  SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY action_time, seq) AS step FROM visit_actions
), walks AS (
  SELECT session_id, step - page_id AS start, list_distinct(list(page_id)) AS met
  FROM steps WHERE page_id BETWEEN 1 AND 8 GROUP BY ALL
), depths AS (
  SELECT session_id, coalesce(max(depth), 0) AS depth FROM (SELECT DISTINCT session_id FROM visit_actions)
  LEFT JOIN (SELECT session_id, len(list_filter(range(1, 9), lambda d: list_has_all(met, range(1, d + 1)))) AS depth FROM walks)
  USING (session_id) GROUP BY 1
)
SELECT session_id, depth, (SELECT count(*) FROM depths AS other WHERE other.depth >= depths.depth) AS sessions_reaching FROM depths
"""


# The way of a purchase, in order.
PURCHASE_STAGES = (CLICK, ORDER, PAY)


def progress_through(events: Column, begin: int) -> Column:
    """The stage reached after `events` (an array of stage numbers in time order) from stage `begin`."""
    return F.aggregate(events, F.lit(begin), lambda reached, stage: reached + (stage == reached).cast("int"))


def category_purchase_funnel(actions: DataFrame, chunk_chars: int = MINUTE_CHARS) -> DataFrame:
    """Per clicked category, the sessions that clicked it, then ordered it, then paid for it.

    Only the order of a session's actions counts; others may lie between.  A
    session's actions on a category are first summarised per minute: for each
    stage that a session may have reached before, the stage it has reached
    after.  Put together in order, these give the session's last stage.  Rows of
    one session at the same time are ordered by `seq`.
    """
    stage = F.array_position(F.array(*map(F.lit, PURCHASE_STAGES)), F.col("action")).cast("int") - 1
    chunk = F.coalesce(F.substring("action_time", 1, chunk_chars), F.lit(""))
    events = category_events(actions, keep=("session_id", "action_time", "seq"))
    chunks = events.groupBy("category_id", "session_id", chunk.alias("chunk")).agg(
        F.array_sort(F.collect_set(F.struct("action_time", "seq", stage.alias("stage")))).alias("events"))
    stages = F.col("events.stage")
    passed = chunks.select(
        "category_id", "session_id", "chunk",
        F.array(*[progress_through(stages, begin) for begin in range(len(PURCHASE_STAGES))], F.lit(len(PURCHASE_STAGES))).alias("after"))
    in_order = passed.groupBy("category_id", "session_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "after"))).alias("chunks"))
    reached = F.aggregate("chunks", F.lit(0), lambda before, chunk: F.get(chunk.after, before))
    counts = in_order.withColumn("reached", reached).groupBy("category_id").agg(*[
        F.count_if(F.col("reached") >= number).alias(name)
        for number, name in enumerate(("clicked_sessions", "ordered_sessions", "paid_sessions"), 1)])
    return counts.where("clicked_sessions > 0").withColumns({
        "order_rate": F.col("ordered_sessions") / F.col("clicked_sessions"),
        "pay_rate": F.try_divide("paid_sessions", "ordered_sessions")})


CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH rows AS (
  SELECT session_id, (action_time, seq) AS place, click_category_id <> -1 AS click,
    CASE WHEN click_category_id <> -1 THEN [CAST(click_category_id AS VARCHAR)]
         WHEN order_category_ids <> 'null' THEN string_split(order_category_ids, ',')
         WHEN pay_category_ids <> 'null' THEN string_split(pay_category_ids, ',') END AS ids,
    click_category_id = -1 AND coalesce(order_category_ids, 'null') <> 'null' AS ordered
  FROM visit_actions
), events AS (
  SELECT * FROM (SELECT session_id, place, click, ordered, unnest(ids) AS category_id FROM rows) WHERE category_id <> ''
), clicked AS (
  SELECT category_id, session_id, min(place) AS place FROM events WHERE click GROUP BY 1, 2
), ordered AS (
  SELECT category_id, session_id, min(e.place) AS place FROM events e JOIN clicked c USING (category_id, session_id)
  WHERE e.ordered AND e.place > c.place GROUP BY 1, 2
), paid AS (
  SELECT DISTINCT category_id, session_id FROM events e JOIN ordered o USING (category_id, session_id)
  WHERE NOT e.click AND NOT e.ordered AND e.place > o.place
)
SELECT c.category_id, count(*) AS clicked_sessions, count(o.place) AS ordered_sessions, count(p.session_id) AS paid_sessions,
  count(o.place) / count(*) AS order_rate,
  CASE WHEN count(o.place) > 0 THEN count(p.session_id) / count(o.place) END AS pay_rate
FROM clicked c LEFT JOIN ordered o USING (category_id, session_id) LEFT JOIN paid p USING (category_id, session_id)
GROUP BY c.category_id
"""
