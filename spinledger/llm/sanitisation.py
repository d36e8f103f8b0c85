"""Redacts PII and the terms that could re-identify it, using only DataFrame functions.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking them is not enough if a nearby surname or street name still identifies them. As in
Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016),
a term's disclosure risk is the fraction of the entity's information content that it reveals:

    disclosure = PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

All probabilities are computed over all documents. A term at or above the threshold is generalised
to its stem if the stem is below the threshold, and redacted otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    forall,
    format_string,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.llm.frames import select_id_and_text, text_digest
from spinledger.operators.lookups import join_lookups
from spinledger.session import materialize

# Possessive quantifiers and anchoring to the start of a run keep matching linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
KINDS = (*PATTERNS, TERM)
REDACTION_MARKER = "[REDACTED]"

_LETTER = r"[\p{L}\p{M}]"


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(regexp_extract_all(reverse(digits), lit("."), 0), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _normalise_entity(kind: Column, value: Column) -> Column:
    """Return the canonical entity key for a match, or null if it fails validation for its kind."""
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    normalised = (
        when(kind == "email", lower(value))
        .when((kind == "ip") & has_valid_octets, value)
        .when(
            (kind == "card") & length(digits).between(12, 19) & _passes_luhn(digits),
            digits,
        )
        .when((kind == "phone") & length(digits).between(9, 15), digits)
    )
    return concat(kind, lit(":"), normalised)


def _find_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return each match's ``kind``, ``value``, ``start`` and ``end``, keyed by text ``digest``.

    Spark has no function that returns all match offsets, so they are computed as a running sum of
    match and gap lengths over a window partitioned by text and kind.
    """
    match_arrays = [
        arrays_zip(
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        )
        for pattern in patterns.values()
    ]
    matches_by_kind = map_from_arrays(lit(list(patterns)), array(*match_arrays))
    match_window = Window.partitionBy("digest", "kind").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(match_window).cast("int")
    return (
        texts.select(
            "digest", "n_docs", explode(matches_by_kind).alias("kind", "found")
        )
        .select(
            "digest", "n_docs", "kind", posexplode("found").alias("number", "match")
        )
        .select("digest", "n_docs", "kind", "number", "match.*")
        .where(col("value").isNotNull())
        .withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
        .drop("number", "gap")
    )


@dataclass(frozen=True)
class Sanitiser:
    """Masks PII entities and any co-occurring terms whose disclosure risk reaches ``threshold``.

    Terms are case-insensitive runs of more than ``stem_length`` letters. Each entity is scored
    against every term it co-occurs with. Co-occurrence in only one distinct text may be due to
    chance, so P(entity | term) is smoothed for such pairs: every ``smoothing_chars`` characters
    between their closest occurrences count as one extra document containing only the term. Stems
    are scored without smoothing, which errs towards redaction. Documents without entities are
    never modified.
    """

    threshold: float = 0.9
    smoothing_chars: float = 100
    stem_length: int = 3

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``spans`` and the sanitised ``text`` for each input row.

        Each span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
        ``replacement``. Spans are sorted by start, then in ``KINDS`` order. Entity matches are
        leftmost and non-overlapping within a kind, and matches that fail validation aren't retried.
        Entities of different kinds may overlap, in which case the union of their spans is replaced.

        Null texts are treated as empty. Null ids and duplicate rows are preserved and count as
        documents. Empty input produces no rows, and other columns are ignored.
        """
        docs = select_id_and_text(docs).withColumn("digest", text_digest())
        texts, entities = self._entities(docs)
        masks = entities.withColumn("replacement", format_string("[%s]", upper("kind")))
        mentions = _group_entities(entities)
        terms = self._term_spans(
            texts, mentions, self._disclosures(docs, texts, mentions)
        )
        rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
        span = struct("start", rank, "end", "kind", "replacement").alias("span")
        spans = materialize(
            _drop_covered_terms(
                masks.select("digest", span).union(terms.select("digest", span))
            )
            .groupBy("digest")
            .agg(sort_array(collect_list("span")).alias("spans"))
        )
        doc_spans = coalesce("spans", array().cast(spans.schema["spans"].dataType))
        return join_lookups(docs, (spans, ["digest"])).select(
            "doc_id",
            transform(doc_spans, lambda span: span.dropFields("rank", "covered")).alias(
                "spans"
            ),
            _redact_spans(col("text"), doc_spans).alias("text"),
        )

    def _entities(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the distinct candidate texts with their ``n_docs``, and the entities in them."""
        may_have_pii = col("text").rlike(
            r"@|\+[0-9]|[0-9](?:\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){11})"
        )
        docs_by_text = docs.where(may_have_pii).groupBy("digest", "text")
        texts = materialize(docs_by_text.agg(count("*").alias("n_docs")))
        entity = _normalise_entity(col("kind"), col("value"))
        matches = _find_matches(texts, PATTERNS).withColumn("entity", entity)
        row_num = row_number().over(
            Window.partitionBy("digest", "kind", "entity").orderBy("end")
        )
        valid_matches = matches.where(col("entity").isNotNull()).withColumn(
            "is_first", row_num == 1
        )
        return texts, materialize(valid_matches.drop("value"))

    @property
    def _term_pattern(self) -> str:
        return f"({_LETTER}{{{self.stem_length}}}){_LETTER}++"

    def _terms_and_stems(self) -> Column:
        """Explode a text into its distinct terms and stems. Stems are shorter than any term."""
        match_arrays = [
            array_distinct(regexp_extract_all("folded", lit(self._term_pattern), group))
            for group in (0, 1)
        ]
        return explode_outer(concat(*match_arrays)).alias("term")

    def _discloses(self, n_term: Column) -> Column:
        """Check whether a pair reaches the threshold, given ``n_term`` documents with its term."""
        pmi = log(col("n_both") / n_term / col("prior"))
        info_content = -log("prior")
        return (info_content > 0) & (pmi >= self.threshold * info_content - 1e-12)

    def _disclosures(
        self, docs: DataFrame, texts: DataFrame, mentions: DataFrame
    ) -> DataFrame:
        """Find each text's terms and stems that disclose a ``group`` in it, before smoothing."""
        lowercase_text = lower("text").alias("folded")
        groups = collect_set(struct("group", "n_entity")).alias("groups")
        texts_with_entities = (
            mentions.groupBy("digest").agg(groups).join(texts, "digest")
        )
        cooccurrences = materialize(
            texts_with_entities.select("digest", "n_docs", "groups", lowercase_text)
            .select("digest", "n_docs", "groups", self._terms_and_stems())
            .select("digest", "n_docs", "term", inline("groups"))
        )
        pair_counts = materialize(
            cooccurrences.groupBy("group", "n_entity", "term").agg(
                F.sum("n_docs").alias("n_both"), count("*").alias("n_texts")
            )
        )
        term_counts = materialize(
            docs.select(lowercase_text)
            .select(self._terms_and_stems())
            .groupBy("term")
            .agg(count("*").alias("n_term"))
            .join(pair_counts.select("term").distinct().hint("shuffle_hash"), "term")
        )

        risky_pairs = materialize(
            join_lookups(pair_counts, (term_counts, ["term"]))
            .withColumn("prior", col("n_entity") / docs.count())
            .where(self._discloses(col("n_term")))
        )
        pairs = join_lookups(
            cooccurrences, (risky_pairs, ["group", "n_entity", "term"])
        )
        return materialize(
            pairs.where(col("prior").isNotNull()).drop("n_docs", "n_entity")
        )

    def _term_spans(
        self, texts: DataFrame, mentions: DataFrame, disclosures: DataFrame
    ) -> DataFrame:
        """Return a span per occurrence of a risky term, using its stem as replacement if safe."""
        join_keys = ["digest", "term"]
        stem_length = lit(self.stem_length)
        candidates = (
            disclosures.groupBy("digest", left("term", stem_length).alias("stem"))
            .agg(collect_set("term").alias("terms"))
            .selectExpr(
                "digest",
                "explode(terms) AS term",
                "array_contains(terms, stem) AS unsafe",
            )
        )
        affected_texts = texts.join(
            disclosures.select("digest").distinct(), "digest", "left_semi"
        )
        occurrences = materialize(
            _find_matches(affected_texts, {TERM: self._term_pattern})
            .withColumn("term", lower("value"))
            .join(candidates.hint("merge"), join_keys)
        )

        single_text_terms = occurrences.join(
            disclosures.where("n_texts = 1").hint("merge"), join_keys
        )
        smoothed_count = col("n_term") + col("distance") / self.smoothing_chars
        nearby_terms = _with_mention_distance(single_text_terms, mentions).where(
            self._discloses(smoothed_count)
        )
        risky_terms = (
            disclosures.where("n_texts > 1")
            .select(join_keys)
            .union(nearby_terms.select(join_keys))
        )
        generalised = concat(left("value", stem_length), lit("*"))
        return occurrences.join(
            risky_terms.hint("merge"), join_keys, "left_semi"
        ).withColumn(
            "replacement", when(col("unsafe"), REDACTION_MARKER).otherwise(generalised)
        )


def _group_entities(entities: DataFrame) -> DataFrame:
    """Return each mention's offsets with its entity's ``group`` and document count, ``n_entity``.

    Entities that occur in exactly the same texts have identical co-occurrence counts, so they are
    grouped. This way a text listing many addresses is paired with its terms only once.
    """
    groups = materialize(
        entities.where("is_first")
        .groupBy("entity")
        .agg(
            F.sum("n_docs").alias("n_entity"),
            bit_xor(xxhash64("digest")).alias("group"),
        )
    )
    mentions = join_lookups(entities, (groups, ["entity"]))
    return materialize(mentions.select("digest", "group", "n_entity", "start", "end"))


def _with_mention_distance(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add each term's ``distance``, in characters, from the nearest mention of its group."""
    is_mention = col("term").isNull()
    start = col("start")
    end = col("end")
    group_window = Window.partitionBy("digest", "group")
    prev_end = F.max(when(is_mention, end)).over(group_window.orderBy(start))
    next_start = F.min(when(is_mention, start)).over(group_window.orderBy(start.desc()))
    return (
        terms.unionByName(mentions, allowMissingColumns=True)
        .withColumn(
            "distance", greatest(least(start - prev_end, next_start - end), lit(0))
        )
        .where(~is_mention)
    )


def _drop_covered_terms(spans: DataFrame) -> DataFrame:
    """Drop term spans inside an entity and add ``covered``, the maximum end of preceding spans."""
    span_window = Window.partitionBy("digest").orderBy("span")
    max_prev_end = F.max("span.end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("covered", zeroifnull(max_prev_end))
        .where((col("span.kind") != TERM) | (col("span.end") > col("covered")))
        .select(
            "digest", col("span").withField("covered", col("covered")).alias("span")
        )
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact_segment(span: Column) -> Column:
        prefix = substring(text, span["covered"] + 1, span["start"] - span["covered"])
        return when(span["end"] > span["covered"], concat(prefix, span["replacement"]))

    suffix = substr(text, zeroifnull(array_max(spans["end"])) + 1)
    return concat(array_join(transform(spans, redact_segment), ""), suffix)
