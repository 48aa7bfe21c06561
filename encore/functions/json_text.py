"""Rules for JSON text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands after a text to show where it ends. Made anew in each process, so no text can hold it.
END_MARK = uuid.uuid4().hex


def is_json_object(text: Column) -> Column:
    """Whether a text as a whole is one JSON object; false for NULL.

    Spark's JSON functions stop reading where the first value ends. So the text
    is set as the first field of a larger object whose second field is named by
    the end mark. Only a single value leaves exactly these two fields.
    """

    def alone(whole: Column) -> Column:
        around = F.concat(F.lit('{"value":'), whole, F.lit(f',"{END_MARK}":0}}'))
        return F.coalesce((F.json_object_keys(around) == F.array(F.lit("value"), F.lit(END_MARK))) & whole.rlike(r"^[ \t\r\n]*\{"), F.lit(False))

    # Inside the array the text has a name, so an expression that makes it is computed once.
    return F.exists(F.array(text), alone)


def parsed_json_object(text: Column, fields: list[str]) -> Column:
    """An array of one struct: ``is_object`` as by ``is_json_object``, and ``fields``, the object's fields as text.

    The text is set in a list, before an element that holds the end mark.
    If the list has just these two elements, the text is a single value, so one
    reading both checks and parses it. Only other texts are looked at again.
    """
    element = "struct<" + ",".join(f"`{n}`:string" for n in [*fields, "_mark"]) + ">"
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"_mark":"{END_MARK}"}}]')), f"array<{element}>", {"allowNonNumericNumbers": "false"})

    def checked(pair: Column) -> Column:
        alone = F.coalesce((F.size(pair) == 2) & pair[0].isNotNull() & (pair[1]["_mark"] == END_MARK), F.lit(False))
        return F.struct(
            F.when(alone, F.lit(True)).otherwise(is_json_object(text)).alias("is_object"),
            # An object with bare control characters is one, but Spark reads no fields from it.
            F.when(alone, pair[0]).alias("fields"),
        )

    # Inside the array the pair has a name, so it is made once.
    return F.transform(F.array(pair), checked)
