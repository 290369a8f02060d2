"""Ready-made jobs over a folder of tables: documents, labels, pages, benchmark, embeddings and conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.centroids import cluster_vectors
from roadpulse.llm.contamination import find_items
from roadpulse.llm.expressions import computed_once
from roadpulse.llm.hamming import nearest_codes, sign_code
from roadpulse.llm.hosts import judge_urls, url_path
from roadpulse.llm.licenses import scan_licenses
from roadpulse.llm.lines import drop_spread_lines
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import group_near_duplicates
from roadpulse.llm.personal_data import find_personal_data
from roadpulse.llm.quality import fit_quality, held_out, score_quality
from roadpulse.llm.reply_trees import format_reply_trees, formatted_text, learnt_text, read_turns
from roadpulse.llm.secrets import find_secrets
from roadpulse.sources.tables import load_table
from roadpulse.workspace import materialize

#: Wordings that name a licence wherever they stand, and their labels.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Addresses that are allowed or blocked whatever their host's reputation.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Shares of the training mix; all other sources fill the rest.
SOURCE_WEIGHTS = {"src0": 0.15, "src1": 0.1, "src2": 0.1}
#: Components of an embedding, its clusters, and the rounds that move their centroids.
EMBEDDING_SIZE, CLUSTERS, CLUSTER_ROUNDS = 64, 40, 5


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, judged by how many owners carry them."""
    return find_secrets(spark, load_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return find_items(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by the Hamming distance of their sign codes, of every fiftieth vector."""
    coded = load_table(spark, data_dir, "embeddings").select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(spark, coded, coded.filter("vec_id % 50 = 0"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that their sources reach the mix's shares, in random order."""
    return mix_sources(load_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a model that has not seen the held-out fifth."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_quality(docs, fit_quality(spark, docs, labels))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that many sources carry."""
    return drop_spread_lines(spark, load_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, one of each kept."""
    return group_near_duplicates(spark, load_table(spark, data_dir, "documents"), shingle_words=2)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, from phrases and from copies of known notices."""
    return scan_licenses(spark, load_table(spark, data_dir, "documents"), phrases=LICENSE_PHRASES)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by rule or host reputation.

    Outcomes come from the quality labels of the documents that pages were made into; the number in a page's address
    is its document's id.
    """
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:[./]|$)", 1)
    known = load_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad")).dropna()
    outcomes = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    return judge_urls(pages, outcomes.join(known, "doc_id").select("url", "bad"), URL_RULES)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    return find_personal_data(spark, load_table(spark, data_dir, "documents"))


def whole_components(vector: str, size: int) -> Column:
    """Components in steps of 1/256, rounded down; NULL unless there are ``size`` of them, all finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size(vector) == size) & F.forall(vector, finite)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster and distance, and how tight each cluster and all of them are."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", whole_components("embedding", EMBEDDING_SIZE).alias("vector"))
    vectors = vectors.filter(F.col("vector").isNotNull())
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    start = [r.vector for r in vectors.orderBy(drawn, "vector").limit(CLUSTERS).collect()]
    assigned, centroids = cluster_vectors(spark, vectors, start, CLUSTER_ROUNDS)
    named = spark.createDataFrame([(c, ",".join(map(str, values))) for c, values in enumerate(centroids)], "cluster int, components string")
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = assigned.select(F.sum("distance")).scalar()
    clusters = named.join(totals, "cluster").withColumns({"inertia": inertia, "centroid_sha256": F.sha2("components", 256)})
    return assigned.select("vec_id", "cluster", "distance").join(F.broadcast(clusters.drop("components")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def chain_digests(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """What can be read back of the conversations in ``turns`` (conv_id, turn, role, text) once formatted for training.

    Each turn answers the one before it, so every conversation is a tree with one path.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(in_order).alias("message_id"), "role", "text")
    placed = materialize(spark, placed, "conversation_turns")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    formatted = format_reply_trees(spark, placed.withColumn("parent_id", parent))
    read = computed_once(formatted, text=formatted_text("pieces"), learnt=learnt_text("pieces"))
    read = computed_once(read, turns=read_turns(F.col("text")))
    as_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(as_lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
