"""Queries that run the corpus operators with production settings on a data folder's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.llm import chat, quality, sentence_pieces
from tillhouse.llm.license_signatures import SIGNATURES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import tokenize_and_split, assign_to_sequences
from tillhouse.llm.personal_data import PII_KINDS, find_personal_data
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.llm.urls import find_hosts_by_keyword, apply_url_rules
from tillhouse.sources.scratch import scratch_folder, write_scratch_table

SEQUENCE_TOKENS = 2048
END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
NEIGHBOURS = 20
QUERY_STRIDE = 20
COMMON_LICENSE_NAMES = ("mit license", "apache license", "general public license")
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed from their examples.

    Matching source and output digests confirm that formatting dropped, duplicated or added nothing.
    """
    template = chat.ChatTemplate()
    examples = chat.build_prefix_examples(turns, template, keep_unanswered=True)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", chat.trainable_text(template).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max(array_size("turns")).cast("bigint").alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            length("trained").cast("bigint").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and results for two policies."""
    documents = read_table(spark, folder, "documents")
    ledger = quality.write_ledger(
        documents, f"{scratch_folder(spark, 'quality')}/ledger"
    )
    return ledger.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.is_kept(quality.MINIMAL)).alias("base_failed"),
        quality.is_kept(quality.STANDARD).alias("kept"),
        "failure_bits",
    )


def license_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and a summary of its `COMMON_LICENSE_NAMES` matches."""
    common_ids = [
        i for i, rule in enumerate(SIGNATURES) if rule.pattern in COMMON_LICENSE_NAMES
    ]
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    matches = scanned.withColumn(
        "base", F.filter("detections", lambda x: x.rule.isin(common_ids))
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return matches.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def packed_pieces(documents: DataFrame, *, with_ids: bool) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = tokenize_and_split(
        documents, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    metadata_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    token_cols = ["ids"] if with_ids else []
    packed = assign_to_sequences(
        pieces.select(*metadata_cols, *token_cols), SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, *token_cols)


def minimum_slack_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    return packed_pieces(read_table(spark, folder, "documents"), with_ids=False)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than one sequence."""
    documents = read_table(spark, folder, "documents")
    counts = count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the plain spans."""

    def format_spans(column: str) -> Column:
        parts = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span.kind == kind)).cast("bigint")

    detections = find_personal_data(read_table(spark, folder, "documents"))
    return detections.withColumn(
        "plain", F.filter("spans", lambda span: span.is_plain)
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def hilbert_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for every 20th vector id."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_lattice(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode(read_table(spark, folder, "documents"), model)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def url_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the URL rules to each page, falling back to a keyword-based host blocklist."""
    pages = read_table(spark, folder, "pages")
    rules = spark.sql(
        f"VALUES {', '.join(map(repr, URL_RULES))} AS rules (host, path, verdict)"
    )
    return apply_url_rules(
        pages,
        rules,
        write_scratch_table(find_hosts_by_keyword(pages), "unwanted-hosts"),
    )
