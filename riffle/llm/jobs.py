"""Jobs over the corpus tables ``documents``, ``labels`` and ``pages`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffle.llm import bpe, exact, licenses, mixing, phrases, privacy, quality, repeats, simhash, tokenfile, urls, webpages
from riffle.sources.tables import read_table


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_sizes(read_table(spark, base, "documents"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, base, "documents"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(read_table(spark, base, "documents"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and a verdict for every document."""
    return quality.judge_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The URL filter's verdict on every page."""
    return urls.judge_urls(read_table(spark, base, "pages"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes the corpus as packed token files and returns where each document lies in them."""
    return tokenfile.token_file_index(read_table(spark, base, "documents"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact.group_copies(read_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by small differences."""
    return simhash.group_near_copies(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages that documents with smaller ids have."""
    return repeats.repeat_digests(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return webpages.extract_text(read_table(spark, base, "pages"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.find_phrases(read_table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data."""
    return privacy.span_digests(read_table(spark, base, "documents"))
