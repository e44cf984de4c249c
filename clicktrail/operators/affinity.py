"""Categories that are ordered together, and products that the same users click."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK, id_list
from clicktrail.operators.actions import ORDER, action_kind
from clicktrail.operators.ranking import top_n_per_group, totals_before
from clicktrail.runtime import checkpoint_root

# Baskets are paired in blocks of so many categories.
BLOCK = 128
# Products that an ordinary user clicks at most.
FEW_PRODUCTS = 20_000
# Product pairs that a task counts in one table, and clicks that it pairs up at a time.
TABLE_CELLS = 1 << 23
PAIRED_AT_ONCE = 1 << 20


def blocks(items: Column) -> Column:
    """The array in pieces of `BLOCK` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: F.slice(items, start, F.lit(BLOCK)))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of different items of each basket (an array `items`, sorted, without repeats), the smaller as `a`.

    A basket is cut into blocks, and one row pairs two blocks.  Nearly all baskets
    are a single block and stay where they are; the block pairs of long ones are
    dealt over all tasks first.
    """
    cut = baskets.select(blocks(F.col("items")).alias("blocks"))
    within = cut.where(F.size("blocks") == 1).select(F.get("blocks", F.lit(0)).alias("left"), F.get("blocks", F.lit(0)).alias("right"))
    numbered = cut.where(F.size("blocks") > 1).select("blocks", F.posexplode("blocks").alias("i", "left"))
    across = numbered.select("left", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("right"))
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = within.unionAll(across.repartition(tasks)).select(F.explode("left").alias("a"), "right")
    return first.select("a", F.explode(F.filter("right", lambda b: b > F.col("a"))).alias("b"))


def category_pair_affinity(actions: DataFrame) -> DataFrame:
    """Pairs of categories in one order list, with support and lift.

    A basket is the set of categories of one order row; lists on click rows don't
    count, and neither do lists without an entry.  support is the share of all
    baskets that hold both, lift how much oftener they meet than if they were
    independent.  `category_a` comes before `category_b`.
    """
    orders = actions.where(action_kind() == ORDER)
    baskets = orders.select(F.array_sort(F.array_distinct(id_list("order_category_ids"))).alias("items")).where(F.size("items") > 0)
    total = baskets.agg(F.count("*").alias("total"))
    single = baskets.select(F.explode("items").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    pairs = basket_pairs(baskets).groupBy("a", "b").agg(F.count("*").alias("baskets"))
    counted = pairs.join(single.toDF("a", "with_a"), "a").join(single.toDF("b", "with_b"), "b")
    # `total` is one row.
    return counted.crossJoin(F.broadcast(total)).select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), "baskets", (F.col("baskets") / F.col("total")).alias("support"),
        (F.col("baskets").cast("double") * F.col("total") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))


CATEGORY_PAIR_AFFINITY_SQL = """
WITH baskets AS (
  SELECT row_number() OVER () AS basket, list_distinct(list_filter(string_split(order_category_ids, ','), lambda e: e <> '')) AS items
  FROM visit_actions WHERE click_category_id = -1 AND order_category_ids <> 'null'
), entries AS (SELECT basket, unnest(items) AS category FROM baskets),
single AS (SELECT category, count(*) AS n FROM entries GROUP BY 1),
total AS (SELECT count(*) AS n FROM baskets WHERE len(items) > 0)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS baskets, count(*) / any_value(t.n) AS support,
  CAST(count(*) AS DOUBLE) * any_value(t.n) / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM entries a JOIN entries b ON a.basket = b.basket AND a.category < b.category
JOIN single sa ON sa.category = a.category JOIN single sb ON sb.category = b.category CROSS JOIN total t
GROUP BY 1, 2
"""


def count_meetings(products: int, groups: int, busy: int, n: int):
    """A function that counts, for one group of products, the users that clicked each of them and another one.

    Its rows are users' products as arrays: their numbers, how many users each has and
    how many busy ones.  Product i belongs to group i % groups.  Of a product's partners,
    those stay that can be among its `n` best, however many busy users they have in common.
    """

    def meetings(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = key[0].as_py()
        met = np.zeros((products - group - 1) // groups * products + products, dtype=np.int32)
        users, crowd = np.zeros(products, dtype=np.int64), np.zeros(products, dtype=np.int64)
        for batch in batches:
            lists = batch.column("numbers")
            numbers = lists.flatten().to_numpy()
            users[numbers] = batch.column("users").flatten().to_numpy()
            crowd[numbers] = batch.column("crowd").flatten().to_numpy()
            sizes = lists.value_lengths().to_numpy().astype(np.int64)
            own = np.flatnonzero(numbers % groups == group)
            row = np.repeat(np.arange(len(sizes)), sizes)[own]
            partners, first = sizes[row], (np.cumsum(sizes) - sizes)[row]
            total = np.cumsum(partners)
            cuts = np.searchsorted(total, np.arange(PAIRED_AT_ONCE, total[-1] + PAIRED_AT_ONCE, PAIRED_AT_ONCE), side="right")
            for start, stop in zip([0, *cuts], [*cuts, len(own)]):
                many = partners[start:stop]
                other = np.arange(many.sum()) + np.repeat(first[start:stop] - np.cumsum(many) + many, many)
                np.add.at(met, np.repeat(numbers[own[start:stop]].astype(np.int64) // groups * products, many) + numbers[other], 1)
        for place, row in enumerate(met.reshape(-1, products)):
            a = place * groups + group
            row[a] = 0
            b = np.flatnonzero(row)
            if not len(b):
                continue
            both = users[a] + users[b]
            least = row[b] + np.maximum(crowd[a] + crowd[b] - busy, 0)
            most = row[b] + np.minimum(crowd[a], crowd[b])
            least, most = least / (both - least), most / (both - most)
            if len(b) > n:
                last = np.lexsort((b, -least))[n - 1]
                b = b[(most > least[last]) | ((most == least[last]) & (b <= b[last]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(b), a), pa.int64()), pa.array(b, pa.int64()), pa.array(row[b], pa.int64())], ["a", "b", "met"])

    return meetings


def similar_products(actions: DataFrame, n: int = 10, few: int = FEW_PRODUCTS) -> DataFrame:
    """For each clicked product, the `n` others most alike in who clicks them.

    Two products are as similar as the share of their users that clicked both.  A
    user's clicks on a product count once.  Of equally similar products the least
    id comes first.

    The products are dealt into groups, and a user's products go to every group that
    has one of them.  There the pairs are counted in a table, so the shuffle doesn't
    carry each pair of each user, and only partners that can be among the best go on.

    This holds for users with up to `few` products.  A crawler that clicks everything
    in a huge catalogue would give a pair for any two products, so the users with more
    are kept as a set at each product, its crowd.  Products with the same crowd and
    number of users are of one kind.  Apart from what ordinary users add, which is known
    by then, all products of a kind are equally similar to any other, so `n` + 1 of each
    kind are enough to find the best.
    """
    clicks = actions.where(F.col("click_product_id") != NO_CLICK)
    checkpoint_root(actions.sparkSession)
    baskets = clicks.groupBy("user_id").agg(F.collect_set("click_product_id").alias("items")).checkpoint()
    busy = F.when(F.size("items") > few, F.struct("user_id"))
    clicked = baskets.select(busy.alias("busy"), F.explode("items").alias("product")).groupBy("product").agg(
        F.count("*").alias("users"), F.sort_array(F.collect_set("busy")).alias("crowd"))
    # Numbered by id, so the smaller of two numbers is the smaller id.
    products = totals_before(clicked.withColumn("one", F.lit(1)), "product", "one", "number").drop("one").checkpoint()
    n_products = products.count()
    groups = n_products * n_products // TABLE_CELLS + 1

    def side(name: str) -> DataFrame:
        return products.select(*(F.col(c).alias(f"{c}_{name}") for c in ("number", "users", "crowd")), F.col("product").alias(name))

    def similarity(common: str) -> Column:
        return F.col(common) / (F.col("users_a") + F.col("users_b") - F.col(common))

    in_crowds = F.size(F.array_intersect("crowd_a", "crowd_b"))
    ordinary = baskets.where(F.size("items").between(2, few)).select("user_id", F.explode("items").alias("product"))
    entry = F.struct(F.col("number").cast("int").alias("number"), F.col("users").cast("int").alias("users"), F.size("crowd").alias("crowd"))
    entries = ordinary.join(products, "product").groupBy("user_id").agg(F.collect_list(entry).alias("entries"))
    dealt = entries.select(
        F.explode(F.array_distinct(F.transform("entries.number", lambda i: i % groups))).alias("group"),
        F.col("entries.number").alias("numbers"), F.col("entries.users").alias("users"), F.col("entries.crowd").alias("crowd"))
    n_busy = baskets.where(F.size("items") > few).count()
    met = dealt.groupBy("group").applyInArrow(count_meetings(n_products, groups, n_busy, n), "a long, b long, met long")
    paired = met.toDF("number_a", "number_b", "met").join(side("a"), "number_a").join(side("b"), "number_b").withColumn(
        "common_users", F.col("met") + in_crowds).select("a", "b", "common_users", similarity("common_users").alias("similarity"))

    crowded = products.where(F.size("crowd") > 0)
    kinds = crowded.select("users", "crowd").distinct().toDF("users_a", "crowd_a")
    samples = top_n_per_group(crowded, ["users", "crowd"], ["product"], n + 1).select("product", "users", "crowd").toDF(
        "b", "users_b", "crowd_b")
    meeting = kinds.withColumn("member", F.explode("crowd_a")).join(
        samples.withColumn("member", F.explode("crowd_b")), "member").drop("member").distinct()
    alike = meeting.withColumn("common_users", in_crowds.cast("bigint")).withColumn("similarity", similarity("common_users"))
    best = top_n_per_group(alike, ["users_a", "crowd_a"], [F.desc("similarity"), "b"], n + 1)
    by_kind = side("a").join(best, ["users_a", "crowd_a"]).where("a <> b").select("a", "b", "common_users", "similarity")

    # A pair found both ways has its full count from the users paired up.
    rows = paired.unionAll(by_kind).groupBy("a", "b").agg(
        F.max("common_users").alias("common_users"), F.max("similarity").alias("similarity"))
    return top_n_per_group(rows, ["a"], [F.desc("similarity"), "b"], n).select(
        F.col("a").alias("product_id"), "rank", F.col("b").alias("similar_product_id"), "common_users", "similarity")


SIMILAR_PRODUCTS_SQL = """
WITH clicks AS (SELECT DISTINCT user_id, click_product_id AS p FROM visit_actions WHERE click_product_id <> -1),
users AS (SELECT p, count(*) AS n FROM clicks GROUP BY 1),
pairs AS (
  SELECT a.p AS product_id, b.p AS similar_product_id, count(*) AS common_users
  FROM clicks a JOIN clicks b ON a.user_id = b.user_id AND a.p <> b.p GROUP BY 1, 2
), rated AS (
  SELECT pairs.*, common_users / (x.n + y.n - common_users) AS similarity
  FROM pairs JOIN users x ON x.p = product_id JOIN users y ON y.p = similar_product_id
)
SELECT product_id, row_number() OVER best AS rank, similar_product_id, common_users, similarity FROM rated
WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id) QUALIFY rank <= 10
"""
