"""Column expressions that read sensor payloads.

A payload is the UTF-8 JSON object a gateway sends per reading. Five
top-level fields matter: ``value``, ``type``, ``deviceID``, ``gatewayID`` and
``event_ts``. Names are matched exactly; missing fields, JSON null, broken
JSON and payloads that are not an object give null.

A payload is parsed once, inside the JVM, into a map of texts. Looking a name up
in it finds the first member of that name, which is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The payload fields a reading is made of.
READING_FIELDS = ("value", "type", "deviceID", "gatewayID", "event_ts")

#: Sensor types the firmware sends, written exactly as the rules expect them.
KNOWN_TYPES = ("gas", "battery", "temp", "humidity", "water", "motion", "door", "power")


def payload_text(payload: str | Column = "value") -> Column:
    """The raw payload bytes read as UTF-8 text."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return col.cast("string")


#: Only JSON proper is read: no single quotes and no bare NaN.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """The members of a JSON object as a map of texts; null for any other text.

    The text is read as the only element of an array, so that anything after the
    object makes it invalid. A text with a "]" could close that array itself, so its
    checksum follows as a second element, which only the whole text can lead to.
    """
    seal = F.when(F.contains(text, F.lit("]")), F.crc32(text.cast("binary")).cast("string"))
    end = F.coalesce(F.concat(F.lit(',{"seal":"'), seal, F.lit('"}]')), F.lit("]"))
    parsed = F.from_json(F.concat(F.lit("["), text, end), "array<map<string,string>>", JSON_OPTIONS)

    def only(p: Column) -> Column:
        sealed = (F.size(p) == 2) & (F.get(p, F.lit(1))["seal"] == seal)
        return F.when(F.when(seal.isNull(), F.size(p) == 1).otherwise(sealed), p[0])

    # The lambda gives the parsed value a name, so that it is computed once.
    return F.transform(F.array(parsed), only)[0]


def text_to_double(text: Column) -> Column:
    """A JSON number, or a string holding a decimal number, NaN or Infinity, as a double.

    Anything else (``true``, ``"abc"``, ``""``, ``"50d"``, ``"0x1p3"``, nested JSON) is null.
    """
    return F.when(text.rlike(r"^\s*([-+.0-9eE]+|NaN|[-+]?Infinity)\s*$"), text.try_cast("double"))


def text_to_epoch_ms(text: Column) -> Column:
    """A decimal number, quoted or not, as epoch milliseconds.

    A fraction is truncated toward zero; any other text is null.
    """
    number = F.when(text.rlike(r"^\s*[-+.0-9eE]+\s*$"), text)
    return F.coalesce(number.try_cast("bigint"), number.try_cast("double").try_cast("bigint"))


def payload_bytes(payload: str | Column = "value") -> Column:
    """Payload length in bytes, 0 for a null payload."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("bigint")


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object, else false (never null)."""
    return json_object(text).isNotNull()
