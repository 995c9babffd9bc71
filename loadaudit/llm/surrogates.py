"""Pseudonymize PII with keyed, format-preserving surrogates, using only built-in Spark functions.

An entity is a kind and a normalized value, so ``(555) 010-4477`` and ``+1 555.010.4477`` are the
same phone number. Each entity maps to one surrogate across the corpus, which preserves coreference,
and surrogates are unique, which keeps entities distinct. Each replacement follows the formatting
and case of the original mention.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    element_at,
    explode,
    isnull,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    rpad,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from loadaudit.frames import union_all
from loadaudit.llm.personal_data import (
    ALPHABETS,
    COUNTRY_CODE,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    IDENTIFIERS,
    TITLES,
)
from loadaudit.llm.rows import (
    ROW,
    content_hash,
    pack_rows,
    split_by_key_bitmap,
    text_or_empty,
    unpack_rows,
)
from loadaudit.operators.groups import first_per_key
from loadaudit.operators.joins import lookup
from loadaudit.sources.scratch import staged, run_staged_job

_ENTITY_KEY = ["kind", "value"]
_SURROGATE_VALUE_KEY = ["kind", "surrogate"]
_NUMERIC_KINDS = ("card", "national_id", "phone")

# Most entities keep their single first-round candidate. Later rounds generate a batch for the rest.
_CANDIDATES_PER_ROUND = 64
_MAX_ROUNDS = 40

_CAPITALISED = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+)?"
)
_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"


class Pseudonymizer:
    """Replaces email addresses, IPv4 addresses, card, national ID and phone numbers, and names.

    - Letters and digits are replaced within their script, and vowels map to vowels. Addresses in the
      same email domain share a surrogate domain. Phone numbers keep their country code. Card numbers
      keep their first digit and Luhn checksum, so a valid number stays valid.
    - A name is a title or one of ``given_names`` followed by a capitalised word. Its parts are then
      replaced throughout that text. Family names keep any gendered suffix and get a new stem. Given
      names are permuted within the list for their script and gender.
    - Except for given names, no surrogate collides with a real entity in the corpus.

    Surrogates are derived from ``key`` with HMAC-SHA256, so reruns are deterministic. The key can be
    recovered from Spark query plans and event logs, which must be kept as private as the corpus.
    """

    def __init__(
        self, key: bytes, given_names: Mapping[object, Sequence[str]] = GIVEN_NAMES
    ):
        self._key = key
        self._name_lists = [
            [name.lower() for name in names] for names in given_names.values()
        ]
        self._given_names = [name for names in given_names.values() for name in names]
        if not key or not self._name_lists or min(map(len, self._name_lists)) < 2:
            raise ValueError(
                "A key is needed, and at least two given names in each list"
            )
        if len(self._given_surrogates) < len(self._given_names):
            raise ValueError("A given name may be listed only once")

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Replace PII in ``text`` with surrogates and add ``n_replaced``, the number of mentions.

        Texts without PII, including nulls, are unchanged. Duplicate rows are preserved, and identical
        texts produce identical output. Most unchanged texts avoid the shuffle.
        """
        edits = run_staged_job(lambda: self._edits(docs))
        candidates, unmatched = split_by_key_bitmap(
            pack_rows(docs, address=content_hash()), edits, "address"
        )
        rows = lookup(candidates, edits, "address", "left").unionByName(
            unmatched, allowMissingColumns=True
        )
        text = col(ROW)["text"].cast("string")
        segments = zip_with(
            split(text, _build_mention_pattern(col("names"))),
            "replacements",
            _concat_ignoring_nulls,
        )
        rewritten = when(isnull("replacements"), text).otherwise(
            array_join(segments, "")
        )
        n_replaced = coalesce(array_size("replacements"), lit(0))
        return unpack_rows(
            rows.withColumns({"text": rewritten, "n_replaced": n_replaced}),
            "text",
            "n_replaced",
        )

    def mentions(self, docs: DataFrame) -> DataFrame:
        """Extract every ``mention`` from each distinct text, with its index (``number``) and entity."""
        text = col("text")
        mention = col("mention")
        kind = col("kind")
        with_names = docs.select(text_or_empty().alias("text")).withColumn(
            "names", self._names_in(text)
        )
        may_match = (col("names") != "") | text.rlike("[0-9@]")
        matches = when(
            may_match, regexp_extract_all(text, _build_mention_pattern(col("names")), 0)
        )
        exploded = with_names.withColumn("address", content_hash()).select(
            "address", "names", posexplode(matches).alias("number", "mention")
        )
        kinds = [
            when(mention.rlike(rf"^(?:{pattern})\z"), name)
            for name, pattern in IDENTIFIERS.items()
        ]
        is_given_name = lower(mention).isin(list(self._given_surrogates))
        value = when(kind.isin(*_NUMERIC_KINDS), _extract_digits(mention)).otherwise(
            lower(mention)
        )
        return (
            exploded.withColumn("names", when(col("number") == 0, col("names")))
            .distinct()
            .withColumn(
                "kind",
                coalesce(*kinds, when(is_given_name, "given_name"), lit("family_name")),
            )
            .withColumn(
                "prefix", _extract_digits(regexp_extract(mention, COUNTRY_CODE, 0))
            )
            .withColumn("value", substr(value, length("prefix") + 1))
        )

    def assign(self, entities: DataFrame) -> DataFrame:
        """Assign a ``surrogate`` to each distinct (``kind``, ``value``) pair.

        Candidates that collide with a real value or an assigned surrogate are rejected. If several
        entities pick the same candidate, the first by value gets it and the rest retry. If a full batch
        is rejected, the entity's format is considered exhausted and it retries with an extra character.
        """
        is_given_name = col("kind") == "given_name"
        name_map = create_map(
            *(lit(name) for pair in self._given_surrogates.items() for name in pair)
        )
        assigned = [
            entities.filter(is_given_name).withColumn(
                "surrogate", name_map[col("value")]
            )
        ]
        real_values = entities.withColumn("surrogate", col("value"))
        pending = entities.filter(~is_given_name).withColumn("growth", lit(0))
        for round_index in range(_MAX_ROUNDS):
            if pending.isEmpty():
                return union_all(assigned)
            candidates = staged(self._candidates(pending, round_index))
            collisions = lookup(
                union_all([real_values, *assigned]),
                candidates,
                _SURROGATE_VALUE_KEY,
                "semi",
            )
            is_free = isnull("taken") & ~col("surrogate").isin(
                list(self._given_surrogates)
            )
            checked = lookup(
                candidates,
                collisions.select(*_SURROGATE_VALUE_KEY, lit(True).alias("taken")),
                _SURROGATE_VALUE_KEY,
                "left",
            )
            sort_order = [desc("free"), "draw"]
            proposals = staged(
                first_per_key(
                    checked.withColumn("free", is_free), _ENTITY_KEY, sort_order
                )
            )
            accepted = first_per_key(
                proposals.filter("free"), _SURROGATE_VALUE_KEY, ["value"]
            )
            assigned.append(staged(accepted.select(*_ENTITY_KEY, "surrogate")))
            extra_length = col("growth") + (~col("free") & lit(round_index > 0)).cast(
                "int"
            )
            rejected = lookup(proposals, assigned[-1], _ENTITY_KEY, "anti")
            pending = staged(
                rejected.select(*_ENTITY_KEY, extra_length.alias("growth"))
            )
        raise RuntimeError(
            "The corpus holds more IP addresses than there are unused ones to stand in"
        )

    def _edits(self, docs: DataFrame) -> DataFrame:
        """Return the detected ``names`` and ordered ``replacements`` for each text with mentions."""
        mentions = staged(self.mentions(docs))
        surrogates = self.assign(staged(mentions.select(*_ENTITY_KEY).distinct()))
        sorted_edits = sort_array(
            collect_list(struct("number", _apply_mention_format().alias("shown")))
        )
        return (
            lookup(mentions, surrogates, _ENTITY_KEY)
            .groupBy("address")
            .agg(
                F.max("names").alias("names"),
                sorted_edits["shown"].alias("replacements"),
            )
        )

    def _names_in(self, text: Column) -> Column:
        """Return the parts of the full names in a text as a regex alternation."""
        given_names = "|".join(rf"\Q{name}\E" for name in self._given_names)
        titles = "|".join(TITLES)
        # The lookahead rejects most capitalised words before the long alternations are tried.
        full_name = (
            rf"{_WORD_START}(?=[\p{{L}}-]{{1,40}}+\.? \p{{Lu}})"
            rf"(?:(?:{titles})\.? |(?:{given_names}) ){{1,5}}{_CAPITALISED}{_WORD_END}"
        )
        words = split(
            array_join(regexp_extract_all(text, lit(full_name), 0), " "), r"\.? "
        )
        # Sort descending so a hyphenated name is matched before its first part.
        return array_join(
            sort_array(array_except(words, lit(["", *TITLES])), asc=False), "|"
        )

    @cached_property
    def _given_surrogates(self) -> dict[str, str]:
        """A mapping from each given name to the next in its HMAC-sorted list, wrapping around."""
        cycles = [
            sorted(
                names, key=lambda name: hmac.digest(self._key, name.encode(), "sha256")
            )
            for names in self._name_lists
        ]
        return {
            name: next_name
            for cycle in cycles
            for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
        }

    def _candidates(self, entities: DataFrame, round_index: int) -> DataFrame:
        """Generate one row per entity and candidate ``surrogate`` for this round."""
        kind, value, seed, extra_length = map(col, ("kind", "value", "seed", "growth"))
        extra_letters = rpad(lit(""), extra_length, "na")
        extra_digits = repeat(lit("0"), extra_length)
        candidate_ids = sequence(
            lit(1), lit(_CANDIDATES_PER_ROUND if round_index else 1)
        )
        domain = substring_index(value, "@", -1)
        stem_suffix_pattern = rf"^(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)}|)\z"
        stem, suffix = (
            regexp_extract(value, stem_suffix_pattern, group) for group in (1, 2)
        )
        seed_input = when(kind == "family_name", stem).otherwise(value)
        seeded = entities.withColumn("draw", explode(candidate_ids)).withColumns(
            {
                "seed": hmac_sha256(
                    self._key,
                    concat_ws(":", kind, lit(round_index), "draw", seed_input),
                ),
                "domain_seed": hmac_sha256(self._key, concat(lit("domain:"), domain)),
            }
        )
        email = concat(
            _randomize_characters(
                concat(substring_index(value, "@", 1), extra_letters), seed
            ),
            _randomize_characters(
                regexp_extract(value, r"@.*\.", 0), col("domain_seed")
            ),
            substring_index(value, ".", -1),
        )
        digits = _randomize_characters(concat(value, extra_digits), seed)
        surrogate = (
            when(kind == "email", email)
            .when(
                kind == "ip", _randomize_ip(value, seed, keep_widths=extra_length == 0)
            )
            .when(
                kind == "family_name",
                concat(
                    _randomize_characters(concat(stem, extra_letters), seed), suffix
                ),
            )
            .when(kind == "card", _build_card_surrogate(value, digits))
            .otherwise(digits)
        )
        return seeded.select(
            *_ENTITY_KEY, "growth", "draw", surrogate.alias("surrogate")
        )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA256 of a string column (RFC 2104)."""

    def digest(pad: int, content: Column) -> Column:
        return unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key_block)), content), 256)
        )

    key_block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    return digest(0x5C, digest(0x36, message.cast("binary")))


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches any identifier or any of ``names``."""
    email_pattern, *numeric_patterns = IDENTIFIERS.values()
    identifiers = lit(rf"{email_pattern}|(?=[\d+(])(?:{'|'.join(numeric_patterns)})")
    with_names = concat(
        identifiers, lit(f"|{_WORD_START}(?:"), names, lit(f"){_WORD_END}")
    )
    return when(names == "", identifiers).otherwise(with_names)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _concat_ignoring_nulls(first: Column, second: Column) -> Column:
    return concat_ws("", first, second)


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom character from the same alphabet."""

    def randomize_character(character: Column, position: Column) -> Column:
        choices = [
            when(character.rlike(pattern), letters) for pattern, letters in ALPHABETS
        ]
        alphabet = coalesce(*choices, character)
        index = pmod(xxhash64(seed, position), length(alphabet)).cast("int")
        return substr(alphabet, index + 1, lit(1))

    return array_join(transform(_split_characters(text), randomize_character), "")


def _randomize_ip(address: Column, seed: Column, keep_widths: Column) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        low = when(keep_widths, element_at(lit([0, 10, 100]), length(octet))).otherwise(
            0
        )
        high = when(
            keep_widths, element_at(lit([10, 100, 256]), length(octet))
        ).otherwise(256)
        return (low + pmod(xxhash64(seed, position), high - low)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    weighted_digits = transform(_split_characters(reverse(digits)), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda total, value: total + value)


def _build_card_surrogate(card: Column, digits: Column) -> Column:
    """Build a card number from ``digits``, preserving the first digit and Luhn checksum of ``card``."""
    payload = concat(left(card, lit(1)), substr(digits, lit(3)))
    check_digit = pmod(_luhn_sum(card) - _luhn_sum(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _apply_mention_format() -> Column:
    """Format the surrogate with the mention's separators (numeric kinds) or casing (all others)."""
    mention = col("mention")
    surrogate = concat("prefix", "surrogate")
    separated = zip_with(
        split(mention, r"\d"), _split_characters(surrogate), _concat_ignoring_nulls
    )
    cased = zip_with(
        _split_characters(mention),
        _split_characters(surrogate),
        lambda original, character: when(
            original.rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character),
    )
    return array_join(
        when(col("kind").isin(*_NUMERIC_KINDS), separated).otherwise(cased), ""
    )
