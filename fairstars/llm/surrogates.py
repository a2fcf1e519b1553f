"""Pseudonymize personal data and credentials with keyed, format-preserving surrogates, using only Spark expressions.

All mentions of an entity get the same surrogate, regardless of document, case or formatting. Surrogates are unique per
entity and never match a real value in the corpus: each entity gets a candidate, and entities that collide are retried.
Collisions are resolved on distinct entities, and only documents that contain a mention are shuffled.
"""

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from fairstars.llm import entities, stand_ins
from fairstars.llm.support.expressions import sanitize_text
from fairstars.llm.support.steps import materialize
from fairstars.operators.skew import join_summary

# The first attempts for a listed given name sample from the list. After the strict attempts, each candidate is longer.
LISTED_NAME_ATTEMPTS = 2
STRICT_ATTEMPTS = 8
MAX_ATTEMPTS = 64
ENTITY_KEY = ["kind", "value"]
SPANS_TYPE = "array<struct<start int, length int, kind string>>"


@dataclass(frozen=True)
class PseudonymizedDocs:
    """Result of ``replace_entities``: each input ``row`` with its pseudonymized ``text`` and ``spans``."""

    rows: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, the new ``text``, ``n_entities`` and ``spans`` (0-based, in code points, with kinds)."""
        return self.rows.select(
            "row.doc_id",
            "text",
            size("spans").cast("long").alias("n_entities"),
            "spans",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with pseudonymized text and all other columns unchanged."""
        return self.rows.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")


def replace_entities(
    docs: DataFrame, secret_key: str | None = None
) -> PseudonymizedDocs:
    """Replace names, street, email and IP addresses, phone, card, bank and social security numbers, and credentials.

    Surrogates are derived from ``secret_key``. With the same key, an entity keeps its surrogate across corpora unless
    it collides or its inferred gender differs. The key defaults to a digest of all detected entities, so reruns are
    deterministic and reproducing them requires the original corpus. An unlisted given name takes the majority gender
    of the titles preceding it; on a tie it is treated as a family name.

    Texts without entities, including null and empty ones, are unchanged and have no spans. Each input row yields one
    output row regardless of its id, so duplicates are preserved and empty input produces empty output.
    """
    rows = docs.select(
        struct("*").alias("row"), col("text").cast("string").alias("text")
    )
    has_entity = entities.has_entity(sanitize_text())
    row_without_text = col("row").withField("text", lit("")).alias("row")
    split_docs = rows.filter(has_entity).select(
        row_without_text, entities.split_on_entities(sanitize_text()).alias("cut")
    )
    split_docs = materialize(
        split_docs.withColumn("row_id", monotonically_increasing_id())
    )
    mentions = materialize(
        split_docs.select(
            "row_id",
            posexplode(entities.extract_mentions(col("cut"))).alias("place", "found"),
        )
        .select("row_id", "place", "found.*")
        .withColumn("kind", entities.classify_mention(col("mention")))
        .withColumn("value", entities.canonicalize(col("kind"), col("mention")))
    )
    gender = entities.majority_gender(col("gender")).alias("gender")
    surrogates = _assign_surrogates(
        materialize(
            mentions.groupBy(*ENTITY_KEY).agg(count("*").alias("n_mentions"), gender)
        ),
        secret_key,
    )
    replacements = _replacements(
        join_summary(mentions.drop("gender"), surrogates, ENTITY_KEY, "n_mentions")
    )

    segments = zip_with(
        "cut.gaps",
        "replacements.text",
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    rewritten = split_docs.join(replacements, "row_id").select(
        "row", array_join(segments, ""), "replacements.span"
    )
    return PseudonymizedDocs(
        rows.filter(~has_entity)
        .withColumn("spans", array().cast(SPANS_TYPE))
        .union(rewritten)
    )


def _assign_surrogates(entities_df: DataFrame, secret_key: str | None) -> DataFrame:
    """Assign each distinct entity a unique ``surrogate``.

    If several entities generate the same unused candidate, the first in sort order gets it and the rest are retried.
    """

    @cache
    def build_candidate(prefer_listed: bool, extra_length: int) -> Column:
        return stand_ins.draw(
            *map(col, [*ENTITY_KEY, "gender", "seed"]), prefer_listed, extra_length
        ).alias("surrogate")

    secret = _digest_entities(entities_df) if secret_key is None else secret_key
    pending = entities_df
    used_values = entities_df.select(col("value").alias("surrogate"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        seed = sha2(concat_ws("\n", lit(secret), lit(str(attempt)), *ENTITY_KEY), 256)
        surrogate = build_candidate(
            attempt < LISTED_NAME_ATTEMPTS, max(attempt + 1 - STRICT_ATTEMPTS, 0)
        )
        # Materialize, or Spark would inline this large expression in the join keys and evaluate it repeatedly per row.
        candidates = materialize(
            pending.withColumn("seed", seed).select(*entities_df.columns, surrogate)
        )
        deduped = candidates.groupBy("surrogate").agg(
            F.min(struct(*entities_df.columns)).alias("entity")
        )
        assigned.append(
            materialize(
                deduped.join(used_values, "surrogate", "left_anti").select(
                    "entity.*", "surrogate"
                )
            )
        )
        pending = candidates.drop("surrogate").join(
            assigned[-1], ENTITY_KEY, "left_anti"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        used_values = used_values.union(assigned[-1].select("surrogate"))
    raise RuntimeError(
        f"some entities found no unused surrogate in {MAX_ATTEMPTS} draws"
    )


def _digest_entities(entities_df: DataFrame) -> str:
    digest = sha2(concat_ws("\n", *ENTITY_KEY), 256)
    digest_parts = [
        conv(substring(digest, 1 + 15 * index, 15), 16, 10).cast("long")
        for index in range(4)
    ]
    return " ".join(map(str, entities_df.agg(*map(bit_xor, digest_parts)).first()))


def _replacements(mentions: DataFrame) -> DataFrame:
    """Collect the replacement ``text`` and ``span`` of each mention per ``row_id``, in document order."""
    formatted = mentions.withColumn(
        "text",
        stand_ins.format_surrogate(
            *map(col, ["kind", "mention", "value", "surrogate"])
        ),
    )
    length = F.length("text")
    end = F.sum(col("gap") + length).over(Window.partitionBy("row_id").orderBy("place"))
    span = struct(
        (end - length).cast("int").alias("start"), length.alias("length"), "kind"
    )
    sorted_replacements = sort_array(collect_list(struct("place", "text", "span")))
    return (
        formatted.withColumn("span", span)
        .groupBy("row_id")
        .agg(sorted_replacements.alias("replacements"))
    )
