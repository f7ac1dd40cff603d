"""Product recommendations per device from stored events.

Item-to-item co-occurrence: two products are related by the number of
successful checkout carts holding both (pairs formed inside each cart row).
A device's interest in a product is the weighted count of its views (1),
cart adds (3) and purchases (5).  A candidate's score for a device sums, over
the products the device touched, interest times co-occurrence; products the
device already bought are left out, and the best ``k`` are kept.

Everything is joins and aggregations on product and device keys, combined
map-side; there is no device-by-product cross product.  A product that most
devices viewed and that was bought with very many others would come close to
one.  Of such a product's partners, a device reads only the first ones, as far
down as one of its ``k`` best can stand that no other product leads to; those
that are candidates anyway are looked up.  The result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.json import field, json_kind, json_text
from clickflow.schemas import CHECKOUT_SUCCESS, PRODUCT_PAGE_VIEW
from clickflow.sources.tables import written

# Interest weight of each event type.
WEIGHTS = {PRODUCT_PAGE_VIEW: 1.0, "cart_add": 3.0, CHECKOUT_SUCCESS: 5.0}
# Products bought together with more others than this are read only in part.
MOST_PARTNERS = 200


def _text_id(v: Column) -> Column:
    """A product id as text (a JSON number by its digits), NULL otherwise."""
    kind = json_kind(v)
    return F.when(kind.isin("string", "integer"), json_text(v))


def interactions(docs: DataFrame) -> DataFrame:
    """(device_id, product_id, event, cart) rows of object documents (``j``)."""
    j = F.col("j")
    dev, coll = field(j, "device_id"), field(j, "collection")
    return docs.where(json_kind(dev) == "string").select(
        json_text(dev).alias("device_id"),
        F.when(json_kind(coll) == "string", json_text(coll)).alias("event"),
        _text_id(field(j, "product_id")).alias("product_id"),
        F.try_variant_get(j, "$.cart_products", "array<variant>").alias("cart"),
    ).where(F.col("event").isin(list(WEIGHTS)))


def _cart_ids(cart: Column) -> Column:
    ids = F.transform(cart, lambda x: _text_id(field(x, "product_id")))
    return F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))


def interest(events: DataFrame) -> DataFrame:
    """Weighted interest per (device, product), and whether the device bought it."""
    weight = F.create_map(*[F.lit(x) for kv in WEIGHTS.items() for x in kv])[F.col("event")]
    single = events.where(F.col("event") != CHECKOUT_SUCCESS).select(
        "device_id", "product_id", weight.alias("w"), F.lit(False).alias("owned")
    ).where(F.col("product_id").isNotNull())
    bought = events.where(F.col("event") == CHECKOUT_SUCCESS).select(
        "device_id", F.explode_outer(_cart_ids(F.col("cart"))).alias("product_id"), weight.alias("w"), F.lit(True).alias("owned")
    ).where(F.col("product_id").isNotNull())
    return single.unionByName(bought).groupBy("device_id", "product_id").agg(
        F.sum("w").alias("w"), F.bool_or("owned").alias("owned")
    )


def co_purchases(events: DataFrame) -> DataFrame:
    """(product_id, other, carts): both orders of each co-purchased pair."""
    ids = _cart_ids(F.col("cart"))
    carts = events.where(F.col("event") == CHECKOUT_SUCCESS).select(ids.alias("ids")).where(F.size("ids") >= 2)
    n = F.size("ids")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(
            F.slice(F.col("ids"), i + 2, n),
            lambda b: F.struct(F.element_at(F.col("ids"), i + 1).alias("a"), b.alias("b")),
        ),
    ))
    exploded = carts.select(F.explode_outer(pairs).alias("p")).where(F.col("p").isNotNull())
    counts = exploded.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("carts"))
    forward = counts.select(F.col("a").alias("product_id"), F.col("b").alias("other"), "carts")
    backward = counts.select(F.col("b").alias("product_id"), F.col("a").alias("other"), "carts")
    return forward.unionByName(backward)


def ranked_partners(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs of products with more than ``most`` partners, which are ranked by
    carts, then by id."""
    broad = pairs.groupBy("product_id").count().where(F.col("count") > most).select("product_id")
    order = Window.partitionBy("product_id").orderBy(F.col("carts").desc(), F.col("other"))
    return pairs.join(broad, "product_id").withColumn("rank", F.row_number().over(order))


def reading_depths(touched: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """``(device_id, product_id, w, depth)``: how many partners of each ranked
    product a device has to read.

    With one such product, ``k`` partners that the device does not own stand
    before all others.  With several, say ``m``, a partner read from none of
    them adds less than an ``m``-th of ``least`` in each, where ``least`` is a
    score that ``k`` new products reach.
    """
    device = Window.partitionBy("device_id")
    levels = ranked.groupBy("product_id", "carts").agg(F.max("rank").alias("upto")).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("upto", "carts"))).alias("levels")
    )
    enough = touched.withColumn("enough", F.count_if("owned").over(device) + k)
    reached = F.get(F.filter("levels", lambda x: x["upto"] >= F.col("enough")), 0)["carts"]
    rows = enough.join(levels, "product_id").withColumn("reached", F.col("w") * F.coalesce(reached, F.lit(0)))
    rows = rows.withColumns({"m": F.count("*").over(device), "least": F.max("reached").over(device)})
    high = F.filter("levels", lambda x: x["carts"] * F.col("w") * F.col("m") >= F.col("least"))
    several = F.coalesce(F.array_max(high["upto"]), F.lit(0))
    depth = F.when(F.col("m") == 1, F.col("enough")).otherwise(several)
    return rows.select("device_id", "product_id", "w", depth.alias("depth"))


def first_partners(depths: DataFrame, ranked: DataFrame) -> DataFrame:
    """``(device_id, other, score)`` of the partners down to each depth.  Ranks are
    joined in blocks of doubling size, so that deeper ones are not read."""
    def block(n: str) -> Column:
        return F.length(F.bin(n))

    blocks = depths.where("depth > 0").withColumn("block", F.explode(F.sequence(F.lit(1), block("depth"))))
    found = blocks.join(ranked.withColumn("block", block("rank")), ["product_id", "block"]).where("rank <= depth")
    return found.select("device_id", "other", (F.col("w") * F.col("carts")).alias("score"))


def recommend(docs: DataFrame, k: int = 10, most: int = MOST_PARTNERS) -> DataFrame:
    """The ``k`` best new products per device, by co-purchase score."""
    events = interactions(docs)
    touched, pairs = written(interest(events), "interest"), written(co_purchases(events), "co_purchases")
    ranked = written(ranked_partners(pairs, most), "ranked_partners")
    depths = written(reading_depths(touched, ranked, k), "reading_depths")
    pair, first = ["device_id", "other"], first_partners(depths, ranked)

    def all_partners(rows: DataFrame) -> DataFrame:
        return rows.join(pairs, "product_id").select(*pair, (F.col("w") * F.col("carts")).alias("score"))

    others = touched.join(ranked.select("product_id").distinct(), "product_id", "left_anti")
    found = all_partners(others).unionByName(first).groupBy(*pair).agg(F.sum("score").alias("score"))
    partly = others.join(depths.select("device_id").distinct(), "device_id", "left_semi")
    known = all_partners(partly).unionByName(first).select(*pair).distinct()
    unread = known.join(depths, "device_id").join(ranked, ["product_id", "other"]).where("rank > depth")
    unread = unread.groupBy(*pair).agg(F.sum(F.col("w") * F.col("carts")).alias("more"))
    scores = found.join(unread, pair, "left").select(
        "device_id", F.col("other").alias("product_id"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")
    )
    fresh = scores.join(touched.where("owned"), ["device_id", "product_id"], "left_anti")
    order = Window.partitionBy("device_id").orderBy(F.col("score").desc(), F.col("product_id"))
    ranks = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranks.select("device_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")
