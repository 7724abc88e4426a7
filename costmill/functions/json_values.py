"""Strictly typed JSON accessors. A type mismatch returns null; values are never coerced."""

from __future__ import annotations


def parse(text: str) -> str:
    """Parse JSON text into a variant; null unless the text is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in
    an array whose second element is a sentinel: the text's own hash, which the text cannot contain.
    """
    pair = as_array(f"""try_parse_json(concat('[', {text}, ',"', md5({text}), '"]'))""")
    return f"transform(array({pair}), pair -> if(try_cast(get(pair, 1) AS string) = md5({text}), pair[0], NULL))[0]"


def as_object(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def as_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def as_string(value: str) -> str:
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def as_number(value: str) -> str:
    return f"if(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({value} AS double), NULL)"
