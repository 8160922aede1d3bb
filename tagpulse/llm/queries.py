"""The corpus operators applied to stored tables: functions of (spark, data_dir).

Each reads the whole ``documents`` table, runs one operator with its usual
parameters, and returns one row per document (or per written sequence), with
digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import training_order
from tagpulse.llm.byte_pairs import decode_documents, encode_documents
from tagpulse.llm.hidden_states import score_texts
from tagpulse.llm.language_profiles import identify_languages, learn_profiles
from tagpulse.llm.mixing import mix_sources
from tagpulse.llm.near_duplicates import group_near_duplicates
from tagpulse.llm.quality_rules import judge_quality
from tagpulse.llm.repeated_spans import remove_repeated_spans
from tagpulse.llm.repeating_runs import collapse_runs
from tagpulse.llm.rule_ensemble import score_quality
from tagpulse.llm.source_divergence import source_divergence
from tagpulse.llm.spot_signatures import fingerprint, likeness, with_next, with_signatures
from tagpulse.llm.tables import fold
from tagpulse.llm.toxicity import score_toxicity
from tagpulse.sources.tables import load


def sha256(data: Column) -> Column:
    return F.sha2(data, 256)


def spaced_once(text: Column) -> Column:
    """The words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " "))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is under a hidden Markov model learned from four fifths of the documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), 5) == 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic, learned from labelled documents outside the held-out fifth."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, docs.filter(~held_out), load(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order; return where each sequence lies and whose text it holds."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return training_order.write_training_order(docs, training_order.new_folder(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from each document."""
    mixed = mix_sources(load(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text without the passages that an earlier document has."""
    kept = remove_repeated_spans(load(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", sha256(spaced_once(F.col("text"))).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to train on."""
    judged = judge_quality(load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies each document belongs to, and how many others it resembles."""
    return group_near_duplicates(load(spark, data_dir, "documents").select("doc_id", "text"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each text and compare it with an edited version of itself and with an unrelated text.

    The edited version ends with the beginning of the next document in place of
    its own last third; so the likeness shows how a fingerprint bears edits.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_signatures(docs, "text", "spots"), ["text", "spots"])
    length, third = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third))
    compared = with_signatures(paired.withColumn("edited", edited), "edited", "edited_spots")
    return compared.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        sha256(F.col("edited")).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each text is by a few learned rules, from labelled documents outside the held-out third."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_quality(docs, docs.filter(~held_out), load(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each text's token ids and of the bytes they decode to."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(decode_documents(encode_documents(docs).drop("text")))


def token_digests(decoded: DataFrame) -> DataFrame:
    count = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", count.alias("n_tokens"), sha256(F.col("ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How each text repeats itself: the number of runs, the longest one, and digests of all runs and of what is left."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", length * 1000, period).alias("exponent_milli"),
        sha256(F.array_join(lines, "")).alias("runs_sha256"),
        sha256(spaced_once(F.col("text"))).alias("collapsed_sha256"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their use of words, and which words set each apart."""
    return source_divergence(load(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text, learned from the documents outside the held-out fifth."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = identify_languages(docs.drop("lang"), learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
