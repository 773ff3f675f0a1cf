"""Jobs that run each operator with its production settings on the full Parquet tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import (
    decontamination,
    language,
    licenses,
    multi_index,
    packing,
    repeated_spans,
    simhash,
    style_tree,
    token_counts,
    tokenization,
    toxicity,
)
from gridtally.llm.corpus import resolve_tokenizer_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
NUM_FOLDS = 5

# DuckDB reference query for benchmark_contamination. It compares every window instead of winnowing.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
item_windows AS (
    SELECT id AS item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)),
document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON NOT is_item AND len(words) >= width),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM document_windows JOIN item_windows USING (phrase, width))
    GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document's text and report how much was removed."""
    return repeated_spans.remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matching item ids."""
    overlap = decontamination.find_benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    hit_word_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        hit_word_count.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = style_tree.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    ).drop("text")


def license_scan(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect full licence texts and licence notices in each document.

    Licence files in ``license_dir`` extend the built-in catalogue.
    """
    catalogue = licenses.load_built_in_catalogue(spark)
    if license_dir:
        catalogue = catalogue.union(licenses.read_catalogue(spark, license_dir))
    return licenses.scan_licenses(read(spark, data_dir, "documents"), catalogue)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return multi_index.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    Document labels are only used to train the text model, not as evidence when classifying their own rows.
    """
    docs = read(spark, data_dir, "documents")
    pages = read(spark, data_dir, "pages")
    evidence = language.extract_document_evidence(docs).unionByName(
        language.extract_page_evidence(pages), allowMissingColumns=True
    )
    return language.identify_languages(
        evidence, language.train_text_model(docs), ["doc_id", "page_id"]
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return packing_manifest(read(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the training sequence placement of each piece of ``docs``, with a checksum instead of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenization.tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return the assembled sequences with their token ids and document start offsets."""
    docs = read(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenization.tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, SEQUENCE_LENGTH))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a lexicon trained on the labels, with one of five folds held out."""
    docs = read(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    lexicon = toxicity.learn_lexicon(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
