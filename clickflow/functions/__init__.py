"""Column helpers: JSON typing on Variant values, price reading, epoch time."""

from clickflow.functions.json import (
    doc_id,
    field,
    is_int32,
    is_int64,
    json_kind,
    json_text,
    object_id_hex,
    parse_document,
)
from clickflow.functions.prices import locale_price, strip_price
