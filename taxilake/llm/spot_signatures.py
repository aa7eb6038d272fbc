"""Document fingerprints from spot signatures.

Prose has common words all over it, while menus, link lists and notices have
few. Each common word of a text (an anchor) therefore marks a spot: the anchor
with the chain of the next two other words. Pairs of neighbouring words without
an anchor are spots too if their hash picks them: about a quarter of all, and the
lowest ones of each text, which are all of a short text. So texts with few anchors
are covered as well, and an edit that adds or removes an anchor changes only the
spots around it. The set of all spots is the document's fingerprint, and two documents
are as alike as their sets overlap (Jaccard).

Near duplicates are searched by set length: sets of very different length
can't be alike, so only sets in the same or the next band of lengths meet, and
only if they share one of their rarest spots. Everything is made of Spark's own
functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.columns import let, running
from taxilake.llm.storage import checkpointed

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a and as at be by for from in is it of on that the this to was with "
    "au avec dans des du est et la le les pour que qui sur un une "
    "als auf das dem den der die ein eine ist mit nicht sich und von zu "
    "con del el los las no para por se su y"
).split()
#: The commonest of them, for signatures that follow these words alone.
CHAIN_ANCHORS = "the of and to in is de la le et der die und el que".split()
#: One in so many pairs without an anchor is a spot, and so are the pairs with the lowest hashes of a text.
ONE_IN, LOWEST = 4, 64
#: Documents in a block when each is set beside its successor, and the most blocks.
BLOCK_ROWS, MOST_BLOCKS = 500, 16_384


def spots(text: Column) -> Column:
    """Sorted array of the 64-bit hashes of a text's distinct spots; null counts as an empty text."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # Anchors are tied to the next other word: "of the house has" becomes "of_the_house has".
    tied = F.regexp_replace(words, rf"(?<![^ _])({'|'.join(ANCHORS)}) ", "$1_")

    def chains(items: Column) -> Column:
        following = F.concat(F.slice(items, F.lit(2), F.size(items)), F.array(F.lit("")))
        return F.zip_with(items, following, lambda item, after: F.struct(item.contains("_").alias("spot"), F.xxhash64(item, F.substring_index(after, "_", -1)).alias("hash")))

    def chosen(chains: Column) -> Column:
        marked = F.filter(chains, lambda chain: chain["spot"] | (F.pmod(chain["hash"], F.lit(ONE_IN)) == 0))
        lowest = F.slice(F.sort_array(F.array_distinct(chains["hash"])), 1, LOWEST)
        return F.concat(marked["hash"], lowest)

    return F.sort_array(F.array_distinct(let(let(F.split(tied, " "), chains), chosen)))


def chain_spots(text: Column, anchors: list[str] = CHAIN_ANCHORS) -> Column:
    """Sorted array of the hashes of a text's anchor chains: each anchor with the next two other words.

    A chain that stands several times counts as often: its repeats are
    numbered, so sets of these hashes overlap as the counts do. An anchor
    that fewer than two other words follow has no chain; null has none.
    """
    words = F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " ")))
    tied = F.regexp_replace(words, rf"(?<![^ ])({'|'.join(anchors)}) ", "$1_")  # "the_of_house has"

    def chains(items: Column) -> Column:
        following = F.concat(F.slice(items, F.lit(2), F.size(items)), F.array(F.lit(None).cast("string")))
        pairs = F.zip_with(items, F.transform(following, lambda i: F.substring_index(i, "_", -1)), lambda item, after: F.struct(item.alias("item"), after.alias("after")))
        # Only a text's last item can lack a word that isn't an anchor.
        whole = F.filter(pairs, lambda p: p["item"].contains("_") & p["after"].isNotNull() & ~p["after"].isin(anchors))

        def of_item(pair: Column) -> Column:
            ending = F.concat_ws(" ", F.substring_index(pair["item"], "_", -1), pair["after"])
            before = let(F.split(pair["item"], "_"), lambda parts: F.slice(parts, F.lit(1), F.size(parts) - 1))
            return let(ending, lambda ending: F.transform(before, lambda anchor: F.xxhash64(anchor, ending)))

        return F.sort_array(F.flatten(F.transform(whole, of_item)))

    def numbered(hashes: Column) -> Column:
        begins = F.transform(hashes, lambda h, at: F.when((at > 0) & (F.get(hashes, at - 1) == h), 0).otherwise(at))
        return let(running(begins, F.greatest), lambda first: F.transform(hashes, lambda h, at: F.xxhash64(h, at - F.get(first, at))))

    return F.sort_array(let(let(F.split(tied, " "), chains), numbered))


def as_text(spots: Column) -> Column:
    """A fingerprint's name: equal for equal sets only."""
    return F.sha2(F.array_join(spots.cast("array<string>"), ","), 256)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of spots."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _block_of(number: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``number``, by halving steps."""
    table = F.lit(bounds).cast("array<bigint>")
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        return F.when(F.get(table, at + step - 1) <= number, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further)


def beside_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, ``text`` and ``next_text`` of the document with the next larger id; the first follows the last.

    Also gives ``block`` and ``borrowed``, which :func:`compare_with_next`
    needs. Blocks of neighbouring ids are cut at quantiles, and the first
    document of each block is also sent to the block before it. So each text
    moves once, however many there are.
    """
    ids = documents.select(F.col(id_column).cast("long").alias("id"))
    count = ids.count()
    blocks = min(MOST_BLOCKS, count // BLOCK_ROWS + 1)
    shares = [i / blocks for i in range(1, blocks)]
    bounds = sorted({int(q) for q in ids.approxQuantile("id", shares, 1 / (4 * blocks))}) if shares else []
    place = _block_of(F.col("id"), bounds) if bounds else F.lit(0)
    first = {r.block: r.first for r in ids.select("id", place.alias("block")).groupBy("block").agg(F.min("id").alias("first")).collect()}
    held = sorted(first)  # at most MOST_BLOCKS
    before = {block: held[i - 1] for i, block in enumerate(held)}
    firsts = F.lit([first.get(b) for b in range(len(bounds) + 1)]).cast("array<bigint>")
    earlier = F.lit([before.get(b) for b in range(len(bounds) + 1)]).cast("array<int>")

    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), text).withColumn("own", place)
    own = F.struct(F.col("own").alias("block"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.get(earlier, F.col("own")).alias("block"), F.lit(True).alias("borrowed"))
    copies = F.when(F.get(firsts, F.col("own")) == F.col("id"), F.array(own, lent)).otherwise(F.array(own))
    spread = rows.select("id", "text", F.inline(copies))
    return spread.withColumn("next_text", F.lead("text").over(_in_order()))


def _in_order():
    return Window.partitionBy("block").orderBy("borrowed", "id")


def compare_with_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each document and an edited text, and compare it with that text and with the next document.

    The edited text has its last half replaced by as much from the start of
    the next document by id. Columns: the id, ``text``, ``edited``, ``spots``,
    ``edited_spots``, ``near_edited`` and ``near_next``.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    marked = (
        beside_next(documents, id_column, text_column)
        .withColumn("edited", edited)
        .withColumn("spots", spots(F.col("text")))
        .withColumn("next_spots", F.lead("spots").over(_in_order()))
        .where("NOT borrowed")
        .withColumn("edited_spots", spots(F.col("edited")))
    )
    return marked.select(
        F.col("id").alias(id_column), "text", "edited", "spots", "edited_spots",
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    spots_of: Callable[[Column], Column] = spots,
) -> tuple[DataFrame, DataFrame]:
    """(members, pairs): each document's ``class_id``, and the classes at least ``threshold`` alike.

    A class is the documents with one fingerprint, named by the smallest id.
    ``pairs`` holds (a, b, likeness) with a < b, so copies cost no pairs.
    Documents without any spot are left out.
    """
    found = documents.select(F.col(id_column), spots_of(F.col(text_column)).alias("spots")).where(F.size("spots") > 0)
    marked = checkpointed(found.withColumn("name", as_text(F.col("spots"))))
    classes = checkpointed(marked.groupBy("name").agg(F.min(id_column).alias("class_id"), F.first("spots").alias("spots")))
    members = marked.select(id_column, "name").join(classes.select("name", "class_id"), "name").select(id_column, "class_id")
    listed = classes.select("class_id", F.explode("spots").alias("spot"))
    held = listed.groupBy("spot").agg(F.count("*").alias("held"))
    ranked = listed.join(held, "spot").groupBy("class_id").agg(F.sort_array(F.collect_list(F.struct("held", "spot"))).alias("ranked"))
    n = F.size("ranked")
    # Two sets this alike share a spot among these first ones of each, in any common order.
    rarest = F.slice("ranked", F.lit(1), n - F.ceil(n * threshold - 1e-9).cast("int") + 1)
    band = F.floor(F.log(n.cast("double")) / -math.log(threshold)).cast("int")
    keyed = ranked.select("class_id", n.alias("n"), band.alias("band"), F.explode(rarest["spot"]).alias("spot"))
    other = keyed.select(F.col("class_id").alias("b"), F.col("n").alias("m"), "spot", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    fits = (F.col("class_id") < F.col("b")) & (F.least("n", "m") >= threshold * F.greatest("n", "m") - 1e-9)
    met = keyed.join(other, ["spot", "band"]).where(fits).select(F.col("class_id").alias("a"), "b").distinct()
    left, right = (classes.select(F.col("class_id").alias(side), F.col("spots").alias(f"{side}_spots")) for side in "ab")
    pairs = met.join(left, "a").join(right, "b").select("a", "b", likeness(F.col("a_spots"), F.col("b_spots")).alias("likeness"))
    return members, pairs.where(F.col("likeness") >= threshold)
