"""Column functions: text normalisation, extraction rules, record and score rules."""

from avisos.functions.text import compact_ws, normalize_text, padded, strip_ws
from avisos.functions.extraction import transaction_fields, transaction_struct
from avisos.functions.records import parse_id, id_status, route_dataset, sanitize_url, serialize_flag
from avisos.functions.scores import confidence, ratio, resolve_label

__all__ = [
    "compact_ws", "normalize_text", "padded", "strip_ws",
    "transaction_fields", "transaction_struct",
    "parse_id", "id_status", "route_dataset", "sanitize_url", "serialize_flag",
    "ratio",
]
