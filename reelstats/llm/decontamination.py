"""Finding benchmark items inside documents, with built-in functions only.

An item is contained in a document if that has a given share of the item's distinct word shingles.
The two may differ a thousandfold in length, so their Jaccard similarity says nothing. MinHash is
therefore used for containment: an item's signature is its smallest shingle hashes, and the share of
them that a document's sketch holds estimates how much of the item is there.

Items are partitioned by size, and a partition's upper bound sets its signature length: more hashes
than a contained item may miss. So no contained item escapes, however long the document. The
candidates are then verified on all shingles. An item that is shorter than a shingle is matched
against the documents' shingles of its own width.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    nullif,
    row_number,
    sequence,
    split,
    xxhash64,
)

from reelstats.llm.corpus import size_aware_join, exclude_ids
from reelstats.operators.joins import join_lookup
from reelstats.scratch import scratch_table, staging_area

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A candidate shares at least this many signature hashes, which chance phrases hardly do.
EXTRA_SIGNATURE_HASHES = 4
# A shingle in more items than this is part of a template, and enters signatures last.
TEMPLATE_ITEM_THRESHOLD = 16

_NULL_ID_SENTINEL = -(2**63)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` wherever that is ``threshold`` or more.

    ``benchmark`` has an integer ``item_id`` and ``text``. Words are runs of letters and digits,
    in lower case. An item with too few words for a shingle is one shorter shingle, found in every
    document that has those words in a row. Texts without words match nothing. Rows that share an id
    pool their shingles, and so do the rows whose id is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    documents = documents.select(_null_safe_id("doc_id"), "text")
    benchmark = benchmark.select(_null_safe_id("item_id"), "text").filter(
        F.size(_tokenize_text()) > 0
    )
    item_widths = benchmark.select(
        least(F.size(_tokenize_text()), lit(shingle_words))
    ).distinct()
    widths = sorted({shingle_words, *(row[0] for row in item_widths.collect())})

    with staging_area(documents.sparkSession) as stage:
        size = count("*").over(Window.partitionBy("item_id"))
        items = stage(
            _hash_shingles(benchmark, [shingle_words])
            .distinct()
            .withColumn("size", size)
        )
        signatures = stage(_build_signatures(items, threshold))
        candidates = stage(
            _find_candidates(_hash_shingles(documents, widths), signatures)
        )

        suspects = size_aware_join(
            documents, candidates.select("doc_id"), "doc_id", "semi"
        )
        found = _verify_candidates(candidates, items, _hash_shingles(suspects, widths))
        return scratch_table(
            found.filter(col("containment") >= threshold).select(
                *(
                    nullif(name, lit(_NULL_ID_SENTINEL)).alias(name)
                    for name in ("doc_id", "item_id")
                ),
                "containment",
            )
        )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds no item, with all their columns."""
    found = find_contamination(documents, benchmark, threshold, shingle_words)
    return exclude_ids(
        documents, found.select(_null_safe_id("doc_id")), _null_safe_id("doc_id")
    )


def _null_safe_id(name: str) -> Column:
    return coalesce(col(name).cast("long"), lit(_NULL_ID_SENTINEL)).alias(name)


def _tokenize_text() -> Column:
    return array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")


def _hash_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """The first column of ``texts`` with the hash of each shingle of each width, repeats included.

    The hash skips nulls, so a shingle that runs past the end equals that of the words it has.
    """
    identity = texts.columns[0]
    starts = sequence(lit(0), greatest(F.size("words") - min(widths), lit(0)))
    words = [get("words", col("start") + step) for step in range(max(widths))]
    hashes = [xxhash64(*words[:width]) for width in widths]
    shingle = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    return (
        texts.select(identity, _tokenize_text().alias("words"))
        .select(identity, "words", explode(starts).alias("start"))
        .select(identity, shingle.alias("shingle"))
    )


def _build_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Each item's smallest hashes, and how many of them are ``needed`` in a document."""

    def may_miss(size: Column) -> Column:
        # The tolerance keeps 0.2 * 10 from being rounded down to 1.
        return floor((1 - threshold) * size + 1e-6)

    partition_bound = F.pow(2, ceil(log2("size")))
    length = least("size", may_miss(partition_bound) + EXTRA_SIGNATURE_HASHES)
    templates = (
        items.groupBy("shingle").count().filter(col("count") > TEMPLATE_ITEM_THRESHOLD)
    )
    order = Window.partitionBy("item_id").orderBy(asc_nulls_first("count"), "shingle")
    return (
        join_lookup(items, templates, "shingle", "left")
        .withColumn("place", row_number().over(order))
        .filter(col("place") <= length)
        .select("shingle", "item_id", (length - may_miss(col("size"))).alias("needed"))
    )


def _find_candidates(shingles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Match the signatures with each document's sketch: all its hashes up to their largest."""
    ceiling = signatures.agg(F.max("shingle")).first()[0]
    sketches = shingles.filter(col("shingle") <= lit(ceiling))
    return (
        size_aware_join(sketches, signatures, "shingle")
        .groupBy("doc_id", "item_id", "needed")
        .agg(F.size(collect_set("shingle")).alias("shared"))
        .filter("shared >= needed")
        .select("doc_id", "item_id")
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, shingles: DataFrame
) -> DataFrame:
    present = size_aware_join(shingles, items.select("shingle"), "shingle", "semi")
    return (
        size_aware_join(candidates, items, "item_id")
        .join(present.distinct(), ["shingle", "doc_id"], "semi")
        .groupBy("doc_id", "item_id")
        .agg((count("*") / F.max("size")).alias("containment"))
    )
