"""Jobs over the text tables in a folder: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to a whole table and returns a compact
account of its result: hashes of texts, counts and spans instead of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import language_model, toxicity
from shopflow.llm.byte_bpe import encode_documents
from shopflow.llm.clustering import lloyd
from shopflow.llm.fill_in_middle import fill_in_middle, restore
from shopflow.llm.fingerprints import fingerprint_edits
from shopflow.llm.licenses import license_notices
from shopflow.llm.mixing import mix
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.personal_data import KINDS, personal_data
from shopflow.llm.repeated_passages import remove_repeats
from shopflow.llm.tables import keep, read
from shopflow.llm.vector_search import highest_products
from shopflow.llm.warc import read_archives, write_archives
from shopflow.llm.words import WORD
from shopflow.session import new_run_folder


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document's text to byte-level BPE ids and decode them again.

    Per document: ``n_tokens``, the SHA-256 of its ids in decimal, joined by
    spaces, and the SHA-256 of the decoded bytes. A null text counts as empty.
    """
    coded = encode_documents(read(spark, data_dir, "documents", "doc_id", "text"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document's text.

    Per document: how many e-mail addresses, IP addresses, payment cards and
    international phone numbers it holds, the SHA-256 of their spans, all
    spans (bank accounts and local phone numbers too) as ``kind:start:end``, and
    the spans' scores. A null text counts as empty.
    """
    base = [kind.name for kind in KINDS[:4]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    docs = read(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(listed(F.filter("found", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.transform("found", lambda x: x["score"]).alias("scores"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Stored ``doc_id, source, size`` of each document; the size is its number of words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return keep(docs.select("doc_id", "source", size.alias("size")), "document_sizes")


def curriculum_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and again for the sources in code point order, null last.

    Every other source fades from one and a half times its weight to half of it;
    the others grow the same way.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), turn % 3 + 1)
    fades = turn % 2 == 0
    return (
        docs.select("source")
        .distinct()
        .select(
            "source",
            (weight * F.when(fades, 1.5).otherwise(0.5)).alias("start_weight"),
            (weight * F.when(fades, 0.5).otherwise(1.5)).alias("end_weight"),
        )
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix of all documents: one and a half times all words, by source weight.

    Per document: its words, its source's words and target, the words that the mix
    takes of it (at most two passes), and when its passes are due, in that order.
    """
    docs = document_sizes(read(spark, data_dir, "documents", "doc_id", "source", "text"))
    plan = mix(docs, curriculum_weights(docs), share=1.5)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions", F.get("positions", F.lit(0)).alias("due")
    ).orderBy("due", "doc_id")


def _finite(cells: Column) -> Column:
    return F.forall(cells, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others.

    Components are rounded down to 256ths, so that scores are exact integers.
    Vectors that are null, or hold a null or a component that isn't finite, take no part.
    """
    cells = F.col("embedding").cast("array<double>")
    vectors = read(spark, data_dir, "embeddings", "vec_id", "embedding").where(_finite(cells))
    scaled = vectors.select(F.col("vec_id").alias("id"), F.transform(cells, lambda x: F.floor(x * 256)).alias("vector"))
    found = highest_products(scaled, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, then read the archives back.

    Per page: the length and digest of its payload, whether its record holds the
    payload (``response``) or refers to an equal one (``revisit``), and to which page.
    """
    folder = new_run_folder(spark, "archives")
    write_archives(read(spark, data_dir, "pages", "page_id", "url", "html"), folder, date="2026-01-01T00:00:00Z")
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edit of it that ends like the next document.

    Per document: its length, both fingerprints, and how alike they say that the
    document is to the edit and to the next document.
    """
    return fingerprint_edits(read(spark, data_dir, "documents", "doc_id", "text"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least four fifths of their word pairs.

    Per document: its number of distinct word pairs, the smallest document of its
    group, and whether it is that document, which a deduplicated corpus keeps.
    """
    return near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"), size=2, percent=80)


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every passage of twenty words or more that stands earlier in the documents.

    Per document: its words, how many are dropped, and the SHA-256 of the rest.
    """
    left = remove_repeats(read(spark, data_dir, "documents", "doc_id", "text"), size=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how much more it is like good documents than like all.

    The target model is counted over the documents labelled as good, the background
    model over all documents; a document's own words are left out of both for its score.
    """
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    good = read(spark, data_dir, "labels", "doc_id", "quality").where("quality = 1").select("doc_id")
    return language_model.score(docs, good)


#: Documents scored at least this high are taken for toxic.
TOXIC_SCORE = 0.3


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that a quarter of the labels is kept from.

    Per document: whether it belongs to the quarter held out for measuring, its score,
    whether that makes it toxic, and the places of the offending words.
    """
    docs, labels = read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "spans")


def arrange_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the middle of half of all documents to their end, for training on gaps.

    Per document: the units that it may be cut after, its form, the lengths of prefix and
    middle, and the SHA-256 of the new text and of the old one rebuilt from it.
    """
    made = fill_in_middle(read(spark, data_dir, "documents", "doc_id", "text"), seed=42, percent=50, suffix_first=80)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings of 64 components into sixteen clusters, in three rounds.

    Components are rounded down to 64ths, so that distances are exact integers. Per vector: its
    cluster, squared distance, the sums of distances over its cluster and over all, and the
    SHA-256 of its centroid. Vectors that are null, shorter or longer, or hold a null
    or a component that isn't finite, take no part.
    """
    cells = F.col("embedding").cast("array<double>")
    vectors = read(spark, data_dir, "embeddings", "vec_id", "embedding").where((F.size("embedding") == 64) & _finite(cells))
    scaled = vectors.select(F.col("vec_id").alias("id"), F.transform(cells, lambda x: F.floor(x * 64)).alias("vector"))
    turn = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = scaled.select(turn.alias("turn"), "vector").orderBy("turn").limit(16)
    starts = first.select((F.row_number().over(Window.orderBy("turn")) - 1).alias("cluster"), "vector")
    found, centroids = lloyd(scaled, starts, rounds=3)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row for each cluster
    digest = F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256).alias("centroid_sha256")
    known = sums.join(centroids.select("cluster", digest), "cluster")
    return found.join(F.broadcast(known), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


#: The notices that are counted where they stand word for word.
PLAIN_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence notices in every document, with errors or without.

    Per document: its words, the places where one of :data:`PLAIN_NOTICES` stands word for word, the first
    and last of them, their licences, all licences found, and how exact the best find is.
    """
    found = license_notices(read(spark, data_dir, "documents", "doc_id", "text"))
    plain = F.filter("found", lambda x: (x["errors"] == 0) & x["notice"].isin(*PLAIN_NOTICES))
    starts = F.transform("plain", lambda x: x["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    return found.withColumn("plain", plain).select(
        "doc_id",
        "n_words",
        F.size("plain").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("plain")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
