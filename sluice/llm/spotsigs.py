"""Document fingerprints by SpotSigs.

A signature starts at a common word and chains the next content words after it.
Common words are spread over running prose and rare in menus and tables, so
signatures follow the author's text.  Long stretches without a common word,
such as text in other languages, have a signature from every word instead, so
that no part of a text goes unseen.  A document's fingerprint is the set of
its signatures, each held as 32 bits.  Two fingerprints are compared by
Jaccard similarity.  Their sizes alone bound it, so pairs too different in
size for a wanted threshold are pruned before the sets are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.neighbours import with_neighbours
from sluice.llm.rules import let
from sluice.llm.storage import save
from sluice.sources.tables import table_path

#: Common words of English, German, French and Spanish that start signatures.
ANCHORS = [
    "a", "an", "and", "are", "be", "can", "for", "in", "is", "it", "of", "that", "the", "this", "to", "was", "with",
    "das", "der", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu",
    "dans", "des", "est", "et", "la", "le", "les", "pour", "que", "un", "une",
    "con", "de", "del", "el", "en", "los", "para", "por", "se", "su", "y",
]
CHAIN = 2
#: More content words than this in a row are a stretch that common words don't cover.
STRETCH = 16


def signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The distinct signatures of a text as sorted 32-bit integers.

    Words are runs of letters and digits in lower case.  A signature is an
    anchor with up to ``chain`` content words that follow it before the next
    anchor.  The start of the text counts as an anchor.  Where more than
    ``STRETCH`` content words follow each other, and in a text without anchors,
    every word starts a signature.  A text without content words has its own
    hash as its only signature; an empty or null text has none.
    """
    plain = F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " "))
    spots = F.split(F.concat(F.lit("^ "), plain, F.lit(" ")), f" (?=(?:{'|'.join(anchors)}) )")

    def chains(spots: Column) -> Column:
        first = F.filter(F.transform(spots, lambda s: F.substring_index(F.btrim(s), " ", chain + 1)),
                         lambda s: F.contains(s, F.lit(" ")))
        bare = F.filter(spots, lambda s: (F.size(spots) == 1) | (
            F.substring_index(F.btrim(s), " ", STRETCH + 1) != F.btrim(s)))
        return F.concat(first, F.flatten(F.transform(bare, lambda s: let(F.split(F.btrim(s), " "), every_chain))))

    def every_chain(words: Column) -> Column:
        starts = F.when(F.size(words) > chain + 1, F.sequence(F.lit(2), F.size(words) - chain))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.array_join(F.slice(words, i, chain + 1), " "))

    found = F.array_sort(F.array_distinct(F.transform(let(spots, chains), lambda s: F.hash(s))))
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<int>"))
            .otherwise(let(found, lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.hash(text))))))


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; below ``least`` it may be 0.

    No similarity can exceed the smaller size over the larger, so pairs whose
    sizes rule out ``least`` are not compared.  Two empty sets are alike.
    """
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = let(F.size(F.array_intersect(one, other)), lambda n: n / (small + large - n))
    return F.when(large == 0, 1.0).when(small < least * large, 0.0).otherwise(shared)


def as_text(found: Column) -> Column:
    """A signature set as one string: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same document with its second half exchanged.

    The last ``floor(n_chars / 2)`` code points give way to as many from the
    start of the next document (all, if it has fewer) in descending order of
    ``doc_id``; the last document takes them from the first.

    The result has one row per row of ``docs``: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness (0 to 1) of the document's fingerprint to the edited one
    (``near_edited``) and to the next document's (``near_next``).  A null text
    counts as empty.  Rows without an id come last.  Of rows that share an id,
    the one with the greatest text is the next document of those before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    placed = with_neighbours(ids, [F.desc_nulls_last("doc_id")])
    placed = save(placed.select("doc_id", "previous", F.struct("doc_id", "n").alias("own"), "next"), "edit-order")
    end = placed.filter("next is null").select("own").first()
    wrap = F.struct(F.lit(end.own.doc_id if end else None).cast("long").alias("doc_id"),
                    F.lit(end.own.n if end else 0).alias("n"))
    before = placed.select("doc_id", F.coalesce("previous", wrap).alias("before"))

    # Signatures are taken after the texts have moved, which costs less than moving both.
    rows = docs.join(before.withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id")).drop("id")
    given = rows.select(F.col("before.doc_id").alias("id"), F.struct(
        F.substring("text", F.lit(1), F.expr("before.n div 2").cast("int")).alias("head"),
        signatures(F.col("text")).alias("found")).alias("next"))
    given = given.groupBy("id").agg(F.max("next").alias("next"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.head", F.lit(1), half))
    both = rows.join(given, F.expr("doc_id <=> id")).select(
        "doc_id", "text", n.cast("long").alias("n_chars"), F.col("next.found").alias("next_found"),
        F.explode(F.array(edited)).alias("edited"))
    # Generators keep the optimizer from computing signatures once for each use.
    pair = F.struct(signatures(F.col("text")).alias("found"), signatures(F.col("edited")).alias("edited_found"))
    both = both.select("doc_id", "n_chars", "next_found", "edited", F.inline(F.array(pair)))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"))


def find_alike(docs: DataFrame, wanted: Column, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All texts whose fingerprints are alike to ``least`` or more to one of the ``wanted`` rows.

    Rows with equal fingerprints form a class, named by its smallest id.  The
    first table holds one row per wanted class and class alike to it:
    ``class_id``, ``other_id``, ``likeness``.  The second gives each ``doc_id``
    its ``class_id``, so copies are never paired with each other.  Rows without
    an id or with an empty text are in neither.

    Sets are partitioned by size, so that alike ones lie in the same or in
    neighbouring partitions.  There they meet only through their rarest
    signatures: two sets can't be alike without sharing one of those.
    """
    keyed = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce(wanted, F.lit(False)).alias("wanted"), F.explode(F.array(signatures(F.col("text")))).alias("found"))
    keyed = save(keyed.filter(F.size("found") > 0).withColumns(
        {"key_a": F.xxhash64("found"), "key_b": F.xxhash64(F.lit(1), "found")}), "spot-sets")
    keys = ["key_a", "key_b"]
    classes = save(keyed.groupBy(*keys).agg(F.min("doc_id").alias("class_id"), F.max("wanted").alias("wanted")), "spot-classes")
    members = keyed.join(classes.drop("wanted"), keys).select("doc_id", "class_id")
    # Rows that share an id can lead several classes, so the keys stay part of a class's name here.
    sets = keyed.drop("wanted").join(classes.withColumnRenamed("class_id", "doc_id"), [*keys, "doc_id"])
    sets = save(sets.dropDuplicates(keys).select(F.struct(*keys).alias("key"), F.col("doc_id").alias("id"), "wanted", "found"),
                "spot-distinct")

    spots = sets.select("key", "wanted", F.size("found").alias("n"), F.explode("found").alias("spot"))
    common = spots.groupBy("spot").agg(F.count("*").alias("sets"))
    ranked = spots.join(common, "spot").groupBy("key", "wanted", "n").agg(
        F.array_sort(F.collect_list(F.struct("sets", "spot"))).alias("ranked"))
    rarest = F.slice("ranked", F.lit(1), (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int"))
    part = F.floor(F.log("n") / (-F.log(F.lit(least)) + 1e-9))
    rare = save(ranked.select("key", "wanted", "n", part.alias("part"), F.explode(rarest).alias("rare"))
                .select("key", "wanted", "n", "part", "rare.spot"), "spot-rare")

    asked = rare.filter("wanted").select(F.col("key").alias("asked"), F.col("n").alias("size"), "spot",
                                         F.explode(F.sequence(F.col("part") - 1, F.col("part") + 1)).alias("part"))
    near = (F.least("n", "size") >= F.greatest("n", "size") * least - 1e-9) & (F.col("key") != F.col("asked"))
    pairs = asked.join(rare, ["part", "spot"]).filter(near).select("asked", "key").distinct()
    one = sets.select(F.col("key").alias("asked"), F.col("id").alias("class_id"), F.col("found").alias("asked_found"))
    links = pairs.join(one, "asked").join(sets.select("key", F.col("id").alias("other_id"), "found"), "key")
    links = links.select("class_id", "other_id", likeness(F.col("asked_found"), F.col("found"), least - 1e-9).alias("likeness"))
    return links.filter(F.col("likeness") >= least), members


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return fingerprint_edits(spark.read.parquet(table_path(base_dir, "documents")))
