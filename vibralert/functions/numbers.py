"""Reading numbers that arrive as text.

Sensor and threshold values travel as JSON strings and are converted the way
the JVM's ``Double.parseDouble`` does: an optional sign, digits with an
optional point and exponent, an optional type suffix, or the words ``NaN`` and
``Infinity``; white space around the number is allowed.  Spark's own cast is
more lenient (it also takes ``nan``, ``inf`` and hexadecimal forms), so the
text is checked against the pattern first and only then cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted number text: sign, decimal digits with optional point and
# exponent, optional d/D/f/F suffix, or NaN / Infinity spelled exactly so.
NUMBER_TEXT_PATTERN = (
    r"^\s*[+-]?(?:NaN|Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?[fFdD]?)\s*\z"
)


def is_number_text(text: Column) -> Column:
    """True when ``text`` is a number under the rule above; null stays null."""
    return text.rlike(NUMBER_TEXT_PATTERN)


def number_from_text(text: Column) -> Column:
    """The double value of ``text``, or null when it is not a number."""
    return F.when(is_number_text(text), text.try_cast("double"))
