"""Column rules that clean raw song catalog fields.

Each rule parses its JSON text once with native JSON functions and never
fails on bad input: malformed values fall back to the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Album name used when no album can be read ("no album").
NO_ALBUM = "暂无专辑"
# Licensor used when the licensing company cannot be read (the house catalog).
DEFAULT_LICENSOR = "乐心曲库"

# A number as Java's BigDecimal or Double reads it: sign, digits, point, exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def album_name(album: Column) -> Column:
    """Name of the first element of a JSON array; else the first 《…》 pair; else NO_ALBUM."""
    n = F.json_array_length(album)
    first_name = F.get_json_object(album, "$[0].name")
    bracketed = F.regexp_extract(album, r"(?s)(《.*?》)", 1)
    return (
        F.when(n > 0, first_name)
        .when(F.coalesce(bracketed, F.lit("")) != "", bracketed)
        .otherwise(F.lit(NO_ALBUM))
    )


def singer_fields(singer_info: Column) -> dict[str, Column]:
    """SINGER1, SINGER1ID, SINGER2, SINGER2ID from a JSON array of {name, id}.

    A missing element, bad JSON or NULL gives ''; an element without the key
    gives NULL. Ids are kept as text whether the JSON holds a number or a string.
    """
    n = F.coalesce(F.json_array_length(singer_info), F.lit(0))
    parsed = F.from_json(singer_info, "array<struct<name:string,id:string>>")

    def pick(pos: int, key: str) -> Column:
        element = F.try_element_at(parsed, F.lit(pos))
        return F.when(n >= pos, F.when(element.isNull(), F.lit("")).otherwise(element[key])).otherwise(F.lit(""))

    return {
        "SINGER1": pick(1, "name"),
        "SINGER1ID": pick(1, "id"),
        "SINGER2": pick(2, "name"),
        "SINGER2ID": pick(2, "id"),
    }


def licensor_name(authorized_company: Column) -> Column:
    """``name`` of a JSON object (NULL when absent); DEFAULT_LICENSOR when not an object."""
    is_object = F.json_object_keys(authorized_company).isNotNull()
    return F.when(is_object, F.get_json_object(authorized_company, "$.name")).otherwise(F.lit(DEFAULT_LICENSOR))


def publish_targets(publish_to: Column) -> Column:
    """'[1.0,2.9]' or '1,2,' -> [1, 2]; non-numeric tokens are skipped; no number gives NULL."""
    tokens = F.split(F.regexp_replace(publish_to, r"[\[\]]", ""), ",")
    numeric = F.filter(F.transform(tokens, lambda t: F.trim(t)), lambda t: t.rlike(NUMBER_PATTERN))
    ints = F.filter(F.transform(numeric, lambda t: t.try_cast("double").try_cast("int")), lambda v: v.isNotNull())
    return F.when(F.size(ints) > 0, ints)
