"""Pseudonymise personal data with keyed, format-preserving surrogates, using only Spark built-ins.

Each mention is normalised to an entity, so that all formats of one phone number get the same
surrogate. The surrogate is generated from a keyed hash of the entity, preserving character
classes, and is then formatted like the original mention.

A collision check over the distinct entities of the whole corpus finds those whose surrogate matches
another entity's surrogate or a real value, and retries them. Only these overrides are joined back
to the documents; every other surrogate is computed within its row.
"""

import hashlib
import hmac
import string
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    explode_outer,
    floor,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from afterbell.llm import entities
from afterbell.llm.batches import temp_column_name
from afterbell.llm.documents import document_key, select_keyed_texts
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small, save

# Character classes, each paired with its replacement alphabet.
_DIGIT_CLASSES = [("[0-9]", string.digits)]
_PHONETIC_CLASSES = [
    *_DIGIT_CLASSES,
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφ"),
    (r"\p{L}", "bcdfghklmnprstvz"),
]
_ALPHANUMERIC_CLASSES = [
    *_DIGIT_CLASSES,
    ("[a-f]", "abcdef"),
    ("[A-F]", "ABCDEF"),
    ("[g-z]", string.ascii_lowercase),
    ("[G-Z]", string.ascii_uppercase),
]

# Attempts per surrogate length. If all of them collide, longer surrogates are generated.
_DRAWS_PER_LENGTH = 8


class _EntityKind(NamedTuple):
    """An entity type. Surrogates preserve the ``head`` and ``tail`` matches and replace the rest."""

    name: str
    pattern: str
    head: str = ""
    tail: str = ""


# Order matters: a mention gets the first kind whose pattern fully matches it.
_ENTITY_KINDS = (
    _EntityKind("email", entities.EMAIL, tail=r"\.\p{L}+"),
    _EntityKind("phone", entities.PHONE_NUMBER),
    _EntityKind("ip_address", entities.IP_ADDRESS),
    _EntityKind("social_security", entities.SOCIAL_SECURITY_NUMBER),
    _EntityKind(
        "card", f"{entities.CARD_NUMBER}|{entities.RARE_CARD_NUMBER}", head="[0-9]"
    ),
    _EntityKind("given_name", entities.GIVEN_NAME),
    _EntityKind("name", entities.NAME_SHAPE, tail=entities.GENDERED_SUFFIX),
    _EntityKind("secret", ".*", head=entities.SECRET_PREFIX),
)
_NUMBER_KINDS = ("phone", "social_security", "card")
_WORD_KINDS = ("email", "given_name", "name")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card and social security numbers and secrets.

    Returns ``docs`` with ``text`` rewritten, plus ``n_replaced`` and ``replacements`` (the kind and
    surrogate of each mention), overwriting columns of those names. Each entity has one surrogate
    across the corpus, unique within its kind. A surrogate never equals a real value in the corpus,
    except that given names are permuted within their script and gender. If a document contains a
    full name, partial mentions of that name in the same document are also replaced.

    The result is deterministic for a given ``key`` and corpus. Anyone with the key can test guesses,
    and query plans expose it, so treat them as secret too. Texts are searched in full; null and
    empty texts and those without mentions are unchanged. Null ids and duplicate rows get no special
    handling.
    """
    overrides = _find_draw_overrides(select_keyed_texts(docs), key)
    join_key_col, draws_col, pattern_col, replacements_col = (
        temp_column_name() for _ in range(4)
    )
    overrides = broadcast_if_small(overrides.toDF(join_key_col, draws_col))
    joined = docs.join(overrides, document_key() == col(join_key_col), "left")

    def replace_mention(mention: Column) -> Column:
        def build_replacement(entity: Column) -> Column:
            attempt = coalesce(try_element_at(draws_col, _entity_key(entity)), lit(0))
            surrogate = _evaluate_once(
                attempt, lambda number: _generate_surrogate(entity, number, key)
            )
            formatted = _evaluate_once(
                surrogate, lambda value: _apply_mention_format(value, mention, entity)
            )
            return struct(entity["kind"].alias("kind"), formatted.alias("surrogate"))

        return _evaluate_once(_normalise_mention(mention), build_replacement)

    with_pattern = joined.withColumn(pattern_col, _mention_pattern(col("text")))
    replaced = with_pattern.withColumn(
        replacements_col,
        transform(_extract_mentions(col(pattern_col)), replace_mention),
    )
    rewritten = _interleave(
        split("text", col(pattern_col)), col(replacements_col)["surrogate"]
    )
    return replaced.withColumns(
        {
            "text": when(size(replacements_col) > 0, rewritten).otherwise(col("text")),
            "n_replaced": size(replacements_col).cast("long"),
            "replacements": col(replacements_col),
        }
    ).drop(join_key_col, draws_col, pattern_col, replacements_col)


def _find_draw_overrides(texts: DataFrame, key: str) -> DataFrame:
    """Return a per-document map from entity key to attempt number, for entities that collided."""
    with ScratchSpace(texts.sparkSession) as scratch:
        # `explode_outer` stops Spark from inferring a filter that would repeat the regex search.
        mention = explode_outer(
            array_distinct(_extract_mentions(_mention_pattern(col("text"))))
        )
        mentions = texts.select("document", mention.alias("mention")).dropna(
            subset="mention"
        )
        entity = _normalise_mention(col("mention")).alias("entity")
        mentions = scratch.save(mentions.select("document", entity))
        real_entities = (
            mentions.filter("entity.kind != 'given_name'").select("entity").distinct()
        )
        overrides = _resolve_collisions(
            scratch.save(real_entities), key, scratch
        ).filter("draw > 0")
        entry = struct(_entity_key(col("entity")), "draw")
        return save(
            mentions.join(broadcast_if_small(overrides), "entity")
            .groupBy("document")
            .agg(map_from_entries(collect_set(entry)).alias("draws"))
        )


def _resolve_collisions(
    real_entities: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``entity`` its first collision-free ``draw``; ties go to the smallest entity."""
    resolved = real_entities.limit(0).withColumns(
        {"draw": lit(0), "claim": col("entity")}
    )
    pending = real_entities
    for iteration in count():
        if pending.isEmpty():
            return resolved.drop("claim")
        # Nearly all entities resolve at once. The rest try all attempts for one length per iteration.
        attempts = (
            range((iteration - 1) * _DRAWS_PER_LENGTH, iteration * _DRAWS_PER_LENGTH)
            if iteration
            else [0]
        )
        entity = col("entity")
        candidate = entity.withField(
            "value", _generate_surrogate(entity, col("draw"), key)
        )
        with_attempts = pending.withColumn("draw", explode(lit(list(attempts))))
        candidates = scratch.save(with_attempts.withColumn("claim", candidate))
        reserved = real_entities.toDF("claim").union(resolved.select("claim"))
        available = candidates.join(reserved, "claim", "left_anti")
        if iteration:
            first_attempt = F.min(struct("draw", "claim")).alias("first")
            available = (
                available.groupBy("entity")
                .agg(first_attempt)
                .select("entity", "first.*")
            )
        assigned = available.groupBy("claim").agg(
            F.min(struct("entity", "draw")).alias("winner")
        )
        assigned = scratch.save(assigned.select("winner.*", "claim"))
        resolved = resolved.unionByName(assigned)
        pending = scratch.save(pending.join(assigned, "entity", "left_anti"))


def _mention_pattern(text: Column) -> Column:
    """Build a regex matching all mentions in a text, including the parts of its full names.

    Card numbers of uncommon lengths are included too, if their check digit is valid.
    """
    full_names = regexp_extract_all(text, lit(entities.FULL_NAME), 0)
    name_parts = regexp_extract_all(
        array_join(full_names, " "), lit(entities.NAME_SHAPE), 0
    )
    # Sort descending so that a compound name matches before its own prefix.
    names = sort_array(array_except(name_parts, lit(entities.TITLES)), asc=False)
    card_candidates = array_distinct(
        regexp_extract_all(text, lit(entities.RARE_CARD_NUMBER), 0)
    )
    valid_cards = array_join(
        F.filter(card_candidates, lambda card: card == _with_check_digit(card)), "|"
    )
    card_prefix = lit(f"{entities.RARE_CARD_START}(?:")
    card_pattern = _evaluate_once(
        valid_cards,
        lambda cards: when(cards != "", concat(card_prefix, cards, lit(")"))),
    )
    alternatives = concat_ws(
        "|", lit(entities.MENTION_PATTERN_START), card_pattern, names
    )
    return concat(alternatives, lit(entities.MENTION_PATTERN_END))


def _extract_mentions(pattern: Column) -> Column:
    return regexp_extract_all(coalesce("text", lit("")), pattern, 0)


def _normalise_mention(mention: Column) -> Column:
    """Return the ``kind`` of a mention, and its ``value`` without case, spacing or country code."""

    def build_entity(kind: Column) -> Column:
        digits = regexp_replace(mention, r"^\+(?:[17]|[0-9]{2})|[^0-9]", "")
        value = when(kind.isin(*_NUMBER_KINDS), digits)
        value = value.when(kind.isin(*_WORD_KINDS), lower(mention)).otherwise(mention)
        return struct(kind.alias("kind"), value.alias("value"))

    kind_cases = [
        (mention.rlike(f"^(?:{kind.pattern})$"), lit(kind.name))
        for kind in _ENTITY_KINDS
    ]
    return _evaluate_once(_case_when(kind_cases), build_entity)


def _entity_key(entity: Column) -> Column:
    return concat_ws(":", entity["kind"], entity["value"])


def _generate_surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """Return the entity's surrogate value for the given ``attempt`` number."""
    kind, value = entity["kind"], entity["value"]
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())

    def generate_from_seed(seed: Column) -> Column:
        def hash_at(index: Column) -> Column:
            digest = sha2(concat_ws(":", seed, index), 256)
            return conv(substring(digest, 1, 12), 16, 10).cast("long")

        expansion = floor(attempt / _DRAWS_PER_LENGTH).cast("int")
        return (
            when(kind == "given_name", _given_name_mapping(key)[value])
            .when(kind == "ip_address", _draw_address(value, expansion, hash_at))
            .otherwise(
                _evaluate_once(
                    _draw_characters(kind, value, expansion, hash_at),
                    lambda candidate: when(
                        kind == "card", _with_check_digit(candidate)
                    ).otherwise(candidate),
                )
            )
        )

    return _evaluate_once(
        sha2(concat_ws(":", key_digest, attempt, _entity_key(entity)), 256),
        generate_from_seed,
    )


def _given_name_mapping(key: str) -> Column:
    """Map each given name to the next in its group, using a cyclic order derived from the key."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += [
            f"{shuffled[index - 1]}:{name}" for index, name in enumerate(shuffled)
        ]
    return str_to_map(lower(lit(",".join(pairs))))


def _draw_characters(
    kind: Column, value: Column, expansion: Column, hash_at: Callable[[Column], Column]
) -> Column:
    """Replace each character between head and tail with one from the same character class.

    That part is first padded with ``expansion`` repeats of a filler.
    """
    pattern_cases = [
        (kind == k.name, lit(f"^({k.head}|)(.+?)({k.tail}|)$")) for k in _ENTITY_KINDS
    ]
    head, body, tail = (
        regexp_extract_all(value, _case_when(pattern_cases), group)[0]
        for group in (1, 2, 3)
    )

    def replace_character(character: Column, index: Column) -> Column:
        def select_alphabet(classes: Sequence[tuple[str, str]]) -> Column:
            return _case_when(
                [(character.rlike(p), lit(letters)) for p, letters in classes]
            )

        letters = when(
            kind == "secret", select_alphabet(_ALPHANUMERIC_CLASSES)
        ).otherwise(select_alphabet(_PHONETIC_CLASSES))
        return _evaluate_once(
            coalesce(letters, character),
            lambda alphabet: alphabet.substr(
                (hash_at(index) % length(alphabet) + 1).cast("int"), lit(1)
            ),
        )

    filler = when(kind.isin(*_WORD_KINDS), "an").otherwise("0")
    characters = split(concat(body, repeat(filler, expansion)), "")
    return concat_ws("", head, transform(characters, replace_character), tail)


def _draw_address(
    address: Column, expansion: Column, hash_at: Callable[[Column], Column]
) -> Column:
    """Generate a surrogate IP address.

    An ``expansion`` of 0 preserves each octet's digit count, 1 allows octets of any width, and
    higher values also append extra digits.
    """

    def replace_octet(octet: Column, index: Column) -> Column:
        width = when(expansion == 0, length(octet)).otherwise(0)
        min_value = lit([1, 1, 10, 100])[width]
        range_size = lit([254, 9, 90, 155])[width]
        return (min_value + hash_at(index) % range_size).cast("string")

    extra_digits = hash_at(lit(-1)).cast("string").substr(lit(2), expansion - 1)
    return concat(
        array_join(transform(split(address, r"\."), replace_octet), "."), extra_digits
    )


def _with_check_digit(number: Column) -> Column:
    """Replace the last digit with the Luhn check digit."""
    body = number.substr(lit(1), length(number) - 1)
    weighted = transform(
        split(reverse(body), ""),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    total = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return concat(body, pmod(-total, lit(10)).cast("string"))


def _apply_mention_format(surrogate: Column, mention: Column, entity: Column) -> Column:
    """Apply a mention's country code, separators and capitalisation to its surrogate."""
    digits = regexp_replace(mention, "[^0-9]", "")
    country_code = digits.substr(lit(1), length(digits) - length(entity["value"]))
    number = _interleave(
        split(mention, "[0-9]"), split(concat(country_code, surrogate), "")
    )
    letters = zip_with(
        split(surrogate, ""),
        split(mention, ""),
        lambda new, old: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    return (
        when(entity["kind"].isin(*_NUMBER_KINDS), number)
        .when(entity["kind"].isin(*_WORD_KINDS), array_join(letters, ""))
        .otherwise(surrogate)
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments, replacements, lambda segment, new: concat_ws("", segment, new)
        ),
        "",
    )


def _case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    expr = when(*cases[0])
    for case in cases[1:]:
        expr = expr.when(*case)
    return expr


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]
