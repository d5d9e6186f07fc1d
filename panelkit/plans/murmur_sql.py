"""DuckDB SQL for the export id: a Murmur3 x86-32 hash chained over state, country and date.

Arithmetic is done in 64 bits and masked to 32. The constants are the standard Murmur3 values.
"""

_UINT32_MASK = 0xFFFFFFFF


def with_export_id(relation: str) -> str:
    """Build a subquery that adds the export ``id`` column to ``relation``."""
    date_words = f"[((record_date - DATE '1970-01-01') & {_UINT32_MASK})::UBIGINT]"
    query = f"(SELECT *, 42::UBIGINT AS h FROM {relation})"
    for words, byte_length in (
        (_utf8_words("state"), "strlen(state)"),
        (_utf8_words("country"), "strlen(country)"),
        (date_words, "4"),
    ):
        for step in _hash_steps(words, byte_length):
            query = f"(SELECT * REPLACE (({step})::UBIGINT AS h) FROM {query})"
    signed_hash = "(h::BIGINT - ((h >> 31) << 32)::BIGINT)::INT"
    return f"(SELECT * EXCLUDE (h), {signed_hash} AS id FROM {query})"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value}) * {factor}::UBIGINT) & {_UINT32_MASK}::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | (({value}) >> {32 - bits}))"


def _utf8_words(column: str) -> str:
    """Build SQL that packs UTF-8 bytes into little-endian words, sign-extending each tail byte to a word."""

    def byte_at(index: str) -> str:
        return f"('0x' || substr(hex(encode({column})), 2 * ({index}) + 1, 2))::UBIGINT"

    full_word = " + ".join(f"{byte_at(f'i + {n}')} * {256**n}" for n in range(4))
    tail_word = f"{byte_at('i')} + if({byte_at('i')} > 127, {_UINT32_MASK - 255}, 0)"
    aligned_length = f"strlen({column}) // 4 * 4"
    return f"""list_concat(
        list_transform(range(0, {aligned_length}, 4), lambda i: ({full_word})::UBIGINT),
        list_transform(range({aligned_length}, strlen({column})), lambda i: ({tail_word})::UBIGINT))"""


def _hash_steps(words: str, byte_length: str) -> list[str]:
    mixed_word = _multiply_uint32(
        _rotate_left(_multiply_uint32("word", 0xCC9E2D51), 15), 0x1B873593
    )
    mixed_hash = f"(({_rotate_left(f'xor(acc, {mixed_word})', 13)} * 5 + {0xE6546B64}) & {_UINT32_MASK})::UBIGINT"
    return [
        f"xor(list_reduce({words}, lambda acc, word: {mixed_hash}, h), {byte_length}::UBIGINT)",
        _multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B),
        _multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35),
        "xor(h, h >> 16)",
    ]
