"""Queries that apply the operators, with production parameters, to the tables in a corpus directory.

Each query is a function of ``(spark, data_dir)``. The accompanying SQL constants are DuckDB reference
implementations for queries that can be expressed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm import (
    embedding_dedup,
    html_text,
    inner_products,
    minhash,
    mixing,
    packing,
    quality,
    repeats,
    scoring,
    toxicity,
    warc,
)
from kithgraph.llm.frames import snapshot, text_bytes
from kithgraph.plans.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, with revisit records for duplicate payloads, and read them back."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.extract_pages(warc.read_archives(spark, archive_dir)).drop("payload")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split (three of four folds)."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    scored = quality.fit_and_classify(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return the position of each piece."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), with_ids=False
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes, including copies, to a mix of 150% of the corpus size."""
    sizes = snapshot(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    mix = mixing.allocate_copies(
        sizes.rows,
        mixing.cyclic_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_COPIES,
        F.col("size"),
    )
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by integer inner product for every fiftieth embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return inner_products.top_inner_products(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes covered by repeated 400-byte substrings in each document and hash the remaining bytes.

    Fifty words are often shorter than that, so the same search also finds repeated 256-byte passages.
    ``n_passage_bytes`` counts the bytes they cover, and ``text`` is the document with them removed.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.mark_repeats_by_length(
        documents, {"spans": 400, "passages": repeats.PASSAGE_BYTES}
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        repeats.count_covered_bytes().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans(), 256).alias("kept_sha256"),
        repeats.count_covered_bytes("passages").alias("n_passage_bytes"),
        repeats.text_outside_spans("passages").alias("text"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    scores = scoring.score(documents, scoring.train(documents.filter(~_in_fold(1, 5))))
    return scores.select(
        "doc_id", _in_fold(1, 5).alias("held_out"), *scores.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on the labels of three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted", "passages"
    )


_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')
"""


def _components_sql(id_table: str) -> str:
    """Build the CTEs for ``components(id, component_id)`` from a table of ids and symmetric ``links(id, other)``."""
    return f"""
    reach(id, other) AS (
        SELECT id, id FROM {id_table} UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
    """


DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id AS id, {_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT id, array_to_string(words[first : first + 4], ' ') AS shingle
        FROM worded, unnest(range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)) AS starts(first)),
    sizes AS (SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
    shared AS (
        SELECT one.id, two.id AS other, count(*) AS common
        FROM shingles AS one JOIN shingles AS two USING (shingle) GROUP BY ALL),
    links AS (
        SELECT shared.id, other FROM shared JOIN sizes AS one USING (id) JOIN sizes AS two ON two.id = other
        WHERE 100 * common >= 75 * (one.size + two.size - common)),
    {_components_sql("worded")}
    SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
    FROM sizes JOIN components USING (id)
"""

_FINITE_SQL = "embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

DUPLICATE_VECTORS_SQL = f"""
    WITH RECURSIVE
    ids AS (SELECT vec_id AS id FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE {_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS (
        SELECT one.id, two.id AS other FROM usable AS one JOIN usable AS two USING (label)
        WHERE one.id <> two.id AND list_cosine_similarity(one.vector, two.vector) >= 0.93),
    {_components_sql("ids")}
    SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
    FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

BEST_MATCHES_SQL = f"""
    WITH usable AS MATERIALIZED (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings WHERE {_FINITE_SQL}),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
        FROM usable AS query JOIN usable AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""
