"""Queries that run each operator on its full table with production settings. Every query takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.cover_trees import deduplicate_embeddings
from clickflow.llm.dataflow import stored
from clickflow.llm.html_extraction import extract_main_text
from clickflow.llm.language_id import identify_languages, train_language_model
from clickflow.llm.licenses import scan_licenses
from clickflow.llm.mixing import MixtureRecipe, mix_sources
from clickflow.llm.near_duplicates import find_near_duplicates
from clickflow.llm.packing import pack_examples
from clickflow.llm.quality import classify_quality
from clickflow.llm.reply_trees import as_reply_chains, format_branches
from clickflow.llm.tables import read_corpus, read_trusted_ids
from clickflow.llm.vantage_points import build_index, search_index

# Half of the tokens come from the open web, English has double weight, and small sources may be upsampled.
TRAINING_RECIPE = MixtureRecipe(
    weights={("web",): 0.5, ("curated",): 0.3, ("community",): 0.2, ("*", "en"): 2},
    domains={
        "src1": "curated",
        "src2": "curated",
        "src3": "curated",
        "src4": "community",
        "src5": "community",
    },
    max_epochs=4,
)

# The license report counts exact matches of these phrases.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the cutoffs."""
    return classify_quality(
        read_corpus(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return the text with its loss spans."""
    return format_branches(
        as_reply_chains(read_corpus(spark, data_dir, "conversations"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_examples(read_corpus(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to match the training recipe, using its current token count as the budget."""
    return mix_sources(read_corpus(spark, data_dir, "documents"), TRAINING_RECIPE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    n_languages = F.size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search_index(
        stored(build_index(vectors)), vectors.filter(F.col("vec_id") % 20 == 0)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and are connected by cosine similarities of at least 0.93."""
    return deduplicate_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarities of at least 0.85 over three-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), words=3, threshold=0.85
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact matches of the base phrases, all matched labels, and the highest similarity."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    base_matches = F.col("base")
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scanned.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.zeroifnull(F.array_max("notices.similarity")).alias("score"),
    )
