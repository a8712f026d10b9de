"""Column expressions for parsing and normalizing addresses, names and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    trim,
    upper,
    xxhash64,
)

from rollbook.functions.columns import column

# Source address format: house number, one or two spaces, street, two spaces, unit.
STREET_PATTERN = r"[^ ]+ {1,2}([^\n]+) {2}"


def street_name(address: str | Column = "res_street_address") -> Column:
    """Extract the untrimmed street name between the house number and the last double space.

    Returns '' for an address in any other format, and null for null input.
    """
    return regexp_extract(address, STREET_PATTERN, 1)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_blank(text: str | Column) -> Column:
    """Check whether the text is empty or contains only spaces. Returns null for null input."""
    return trim(text) == ""


def stripped(text: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including line breaks."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def folded(text: str | Column) -> Column:
    """Normalize a name for comparison by trimming spaces and converting to uppercase."""
    return upper(trim(text))


def door_address(address: str | Column = "res_street_address") -> Column:
    """Normalize an address's case and spacing so that it identifies a single residence."""
    return regexp_replace(folded(address), " {2,}", " ")


def has_flat(address: str | Column = "res_street_address") -> Column:
    """Check whether the address has a unit after the double space that follows the street."""
    return column(address).rlike(r"\A *+[^ ]++ ++[^ ].* {2}[^ ]")


def phone_digits(phone: str | Column = "full_phone_number") -> Column:
    """Normalize a phone number to ten digits, or null if it is too short, too long or all zeros."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return regexp_substr(digits, lit(r"\A(?!0{10})[0-9]{10}\z"))


def one_edit_keys(name: str | Column) -> Column:
    """Generate blocking keys. Two names share a key if and only if their edit distance is <= 1.

    Each key is a 128-bit hash of the prefix and suffix around a wildcard, which either replaces
    one character or is inserted at a character boundary. A name of n characters has 2n + 1 keys,
    so similar names can be found by grouping on the keys instead of by pairwise comparison.
    """
    name = column(name)

    def build_key(index: Column) -> Column:
        prefix = left(name, shiftright(index, 1))
        suffix = substr(name, shiftright(index + 1, 1) + 1)
        return struct(
            *(
                xxhash64(lit(seed), prefix, suffix).alias(f"half_{seed}")
                for seed in range(2)
            )
        )

    return transform(sequence(lit(0), 2 * length(name)), build_key)
