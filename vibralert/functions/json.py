"""Strict JSON parsing.

Spark's JSON reader is lenient by default: it takes single quotes and bare
NaN / Infinity tokens.  Payloads must be standard JSON, so those extensions
are switched off and refused text lands in a corrupt-record field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Reader options that hold JSON to its standard syntax.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Field of the element that closes a text (see ``one_value``).
HASH_FIELD = "_hash"


def parse_json_once(df: DataFrame, text: Column, schema: StructType, alias: str,
                    keep: list, **also: Column) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``alias``, exactly once per row.

    A plain ``select(from_json(...))`` lets the optimizer copy the parse into
    every later filter that reads a parsed field (one copy per predicate).
    Producing the parsed value through a one-element generator pins it to a
    single evaluation per row, and still keeps null and malformed rows.
    ``also`` adds further named columns computed in the same step.  Text with
    anything but one value, such as two objects or words after one, gives null.
    """
    extra = [expr.alias(name) for name, expr in also.items()]
    # The text and its hash are used several times, so each is computed in a step of its own.
    texts = df.withColumn("_text", text).withColumn("_mark", F.sha2("_text", 256))
    value = one_value(F.col("_text"), schema, F.col("_mark")).alias(alias)
    return texts.select(*keep, F.inline(F.array(F.struct(value, *extra))))


def quote_numbers(text: Column, fields) -> Column:
    """``text`` with the bare numbers of the named fields as JSON strings.

    Read as text, a bare number would be written anew by the JSON reader
    (``1.50`` as ``1.5``); quoted, it keeps its spelling.  Most texts have no bare
    number, which a much shorter pattern tells.
    """
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    pattern = rf'("(?:{"|".join(fields)})"\s*:\s*)({number})(?=\s*[,}}])'
    return F.when(text.rlike(r'"\s*:\s*[-\d]'), F.regexp_replace(text, pattern, '$1"$2"')).otherwise(text)


def one_value(text: Column, schema: StructType | ArrayType, mark: Column | None = None) -> Column:
    """``text`` as exactly one JSON object or array of texts (``schema``), else null.

    The JSON reader skips what follows the first complete value.  Here the text is
    the first element of an array, and a second one holds the text's hash.  Only a
    text of exactly one value leaves two elements, and none can contain its own hash.
    A struct gets a further field for the hash, which is null in the result.
    ``mark`` is the hash, if the caller has it.
    """
    mark = F.sha2(text, 256) if mark is None else mark
    if isinstance(schema, StructType):
        element = StructType([*schema.fields, StructField(HASH_FIELD, StringType())])
        opening, closing, held = f'{{"{HASH_FIELD}":"', '"}]', lambda last: last[HASH_FIELD]
    else:
        element, opening, closing, held = schema, '["', '"]]', lambda last: F.get(last, F.lit(0))
    whole = F.concat(F.lit("["), text, F.lit("," + opening), mark, F.lit(closing))
    # Held in an array of one element, the text is parsed once for all uses.
    parsed = F.array(F.from_json(whole, ArrayType(element), STRICT_JSON))
    complete = lambda both: (F.size(both) == 2) & (held(F.get(both, F.lit(1))) == mark)
    return F.get(F.transform(parsed, lambda both: F.when(complete(both), F.get(both, F.lit(0)))), F.lit(0))
