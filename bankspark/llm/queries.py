"""The operators of this package applied to the tables of a folder.

Every query takes (spark, tables_dir) and covers its whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankspark.llm.attribution import attribute_tokens
from bankspark.llm.bpe import decode_ids, encode_texts
from bankspark.llm.decontamination import find_leaks
from bankspark.llm.frames import materialise
from bankspark.llm.manifest import build_manifest, fold_path, path_digest, record_digest
from bankspark.llm.packing import pack_documents
from bankspark.llm.quality import fit_quality
from bankspark.llm.simhash import near_duplicates
from bankspark.llm.tokens import default_tokenizer
from bankspark.llm.topk import top_k
from bankspark.llm.url_filter import judge_urls
from bankspark.llm.warc import read_archives, write_archives
from bankspark.llm.whitening import fit_whitening
from bankspark.llm.wrappers import main_text
from bankspark.sources.tables import table_path, workspace

#: Documents that score below this are rejected.
QUALITY_THRESHOLD = 0.3

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: F.Column) -> F.Column:
    """True for the fifth of the documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, learning from labels outside the held-out fifth."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits."""
    return near_duplicates(_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_tokens", "step_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every benchmark item that a document contains, wholly or nearly."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _page(record: str) -> F.Column:
    """The page id at the end of a record id."""
    return F.substring_index(record, ":", -1).cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and report what the archives hold."""
    folder = workspace(spark, "web-archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        _page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page("refers_to").alias("refers_to"), "target_uri", "error")


def _whole(x: F.Column) -> F.Column:
    """256 times a component, rounded down; null where it is not finite."""
    x = x.cast("double")
    return F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform("embedding", _whole).alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("long"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the address of every page. Word counts come from the pages themselves."""
    pages = _table(spark, tables_dir, "pages")
    return judge_urls(pages, pages, URL_RULES, text_col="html")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that each line of every document takes up."""
    lines = _table(spark, tables_dir, "documents").select("doc_id", F.split("text", "\n").alias("sections"))
    return attribute_tokens(lines, default_tokenizer())


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents by language, and whether each still proves its place.

    To show what the proofs are worth, the text of about every third document is
    lower-cased before it is checked; those that had capital letters fail.
    """
    docs = _table(spark, tables_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text: F.Column) -> F.Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(touched, leaf(F.translate("text", capitals, capitals.lower()))).otherwise(F.lit(None))
    records = docs.select("doc_id", "lang", leaf(F.col("text")).alias("_leaf"), found.alias("_found"))
    manifest = build_manifest(records, F.col("_leaf"), "lang", ["doc_id"])
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        fold_path(F.coalesce("_found", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    encoded = encode_texts(_table(spark, tables_dir, "documents"), default_tokenizer())
    return decode_ids(encoded, default_tokenizer()).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading principal components of every vector, in 64ths, scaled to variance one."""
    def usable(x: F.Column) -> F.Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    vectors = materialise(_table(spark, tables_dir, "embeddings").where(F.forall("embedding", usable)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("x")), "vectors")
    fit = fit_whitening(vectors, "x")
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances))
    return fit.transform(vectors, "vec_id", "x").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
