"""Column expressions: document parsing, number coercion, address and time checks, buckets,
labels, message keys and Avro binary encoding."""

from logrollup.functions.fields import (
    epoch_seconds,
    is_ipv4,
    iso_event_time,
    parse_document,
    whole_document,
    whole_number,
)
from logrollup.functions.keys import stats_key
from logrollup.functions.timebuckets import Grain, grains, label_epoch, offset_seconds, render_label

__all__ = [
    "Grain",
    "epoch_seconds",
    "grains",
    "is_ipv4",
    "iso_event_time",
    "label_epoch",
    "offset_seconds",
    "parse_document",
    "whole_document",
    "render_label",
    "stats_key",
    "whole_number",
]
