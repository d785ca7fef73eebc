"""Jobs over the tables of a folder, one Parquet dataset per table, with production settings.

Each function takes a session and the folder, runs one operator over its whole table and
returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.exact_search import highest_products
from riskframe.llm.fingerprint import fingerprint_versions
from riskframe.llm.jaccard_join import link_documents
from riskframe.llm.language import identify_language, train_language_model
from riskframe.llm.line_templates import drop_recurring_lines
from riskframe.llm.main_text import extract_main_text
from riskframe.llm.neighbours import nearest_neighbours
from riskframe.llm.packing import pack_documents
from riskframe.llm.phrases import mine_phrases
from riskframe.llm.pieces import segment_documents
from riskframe.llm.token_alignment import align_documents
from riskframe.llm.url_filter import ALLOW, BLOCK, filter_urls, labelled_urls, train_url_model
from riskframe.llm.warc import archive_round_trip

#: Host and path rules of the URL filter; the longest that fits decides.
URL_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: page_id, host, path, rule, verdict, score."""
    return filter_urls(_table(spark, folder, "pages"), train_url_model(labelled_urls(spark)), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens: the place of every piece."""
    return pack_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones: doc_id, held_out, lang_pred, score, lang_accepted."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    documents = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = train_language_model(documents.where(~F.col("held_out")))
    return identify_language(documents.drop("lang"), model).drop("text")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents: doc_id, text, n_dropped."""
    return drop_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles: doc_id, n_shingles, component_id."""
    return link_documents(_table(spark, folder, "documents"), width=4, percent=85)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector among all others: query_id, rank, vec_id, score."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    records = archive_round_trip(_table(spark, folder, "pages"), least_bytes=0)
    return records.where("problem IS NULL").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best piece segmentations of every document with their piece ids, encoded and decoded again."""
    return segment_documents(_table(spark, folder, "documents"), n=3, with_text=False)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprint_versions(_table(spark, folder, "documents"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most: lang, rank, phrase, a, l, r, n, score."""
    return mine_phrases(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document correspond, with counts over all documents."""
    return align_documents(_table(spark, folder, "documents"))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256: query_id, rank, vec_id, score."""
    vectors = _table(spark, folder, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, steps=256)
