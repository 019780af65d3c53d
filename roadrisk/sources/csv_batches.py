"""Conversion between Arrow batches of raw CSV lines and typed party fields.

Spark's CSV source binds columns by position across files and silently repairs invalid bytes and quotes, so it cannot
validate records. Built-in string expressions can, but took four times as long as these Arrow kernels. Each batch is
decoded in one call, and only lines containing a quote are parsed individually.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrisk.codes import MINGUO_OFFSET
from roadrisk.schema import PARTY_FIELDS

ENCODING = "cp950"

# A field is quoted only if it starts with a quote. Backslashes and other quotes are literal characters.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+),'
_INTEGER_PATTERN = r" *([+-]?)0*([0-9]{1,19})(?:\.0+)? *"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *$"
_INTEGER_TYPES = {"int": "int32", "bigint": "int64"}

# Code page 950 cannot encode this character, so in decoded text it always indicates invalid bytes.
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Match lines that end inside a quoted field, starting either outside one (_OPENS_QUOTE) or inside one (_STAYS_QUOTED).
_QUOTED_TEXT = '(?:[^"]|"")*'
_AFTER_QUOTES = '(?:[^",][^,]*)?,'
_UNCLOSED_FIELD_PATTERN = f'(?:(?:"{_QUOTED_TEXT}")?{_AFTER_QUOTES})*"{_QUOTED_TEXT}'
_OPENS_QUOTE = f"^{_UNCLOSED_FIELD_PATTERN}$"
_STAYS_QUOTED = f'^{_QUOTED_TEXT}(?:"{_AFTER_QUOTES}{_UNCLOSED_FIELD_PATTERN})?$'


class _Fields(NamedTuple):
    """Tokenized lines: line ``i`` has ``widths[i]`` fields beginning at ``cells[starts[i]]``. Empty fields are null."""

    cells: pa.Array
    starts: np.ndarray
    widths: np.ndarray
    undecodable: np.ndarray


def parse_lines(lines: pa.Array, headers: pa.Array) -> dict[str, pa.Array]:
    """Parse each line into party fields using its file's header. ``reason`` holds the first failed check, if any."""
    cells, starts, widths, undecodable = _split(lines)
    encoded_headers = headers.dictionary_encode()
    header_fields = _split(encoded_headers.dictionary)
    header_names = (
        header_fields.cells.slice(start, width).to_pylist()
        for start, width in zip(header_fields.starts, header_fields.widths)
    )
    header_width, *column_indices = np.array(list(map(_parse_header, header_names)))[
        encoded_headers.indices.to_numpy()
    ].T

    columns = {}
    has_invalid_number = np.zeros(len(lines), bool)
    for field, column_index in zip(PARTY_FIELDS, column_indices):
        raw_values = cells.take(
            pa.array(starts + column_index, mask=column_index >= widths)
        )
        columns[field.name] = _cast_column(raw_values, field.type)
        has_invalid_number |= _null_mask(columns[field.name]) & ~_null_mask(raw_values)

    error_masks = {
        "header": header_width == 0,
        "encoding": undecodable,
        "shape": (widths == 0) | (widths > header_width),
        "number": has_invalid_number,
        "date": _invalid_date_mask(
            columns["roc_year"], columns["month"], columns["day"]
        ),
    }
    return {
        "reason": pc.case_when(pc.make_struct(*error_masks.values()), *error_masks),
        **columns,
    }


def merge_multiline_records(
    lines: pa.Array, is_file_start: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge lines split by a newline inside a quoted field. Returns each record's start index, and the records.

    The first line always starts a new record, as does any line flagged in ``is_file_start``.
    """
    opens_quote, stays_quoted = (
        np.array(pc.match_substring_regex(lines, pattern))
        for pattern in (_OPENS_QUOTE, _STAYS_QUOTED)
    )
    is_continuation = np.zeros(len(lines) + 1, bool)
    for line_index in np.flatnonzero(opens_quote):
        in_quotes = not is_continuation[line_index]
        while (
            in_quotes
            and (line_index := line_index + 1) < len(lines)
            and not is_file_start[line_index]
        ):
            is_continuation[line_index], in_quotes = True, stays_quoted[line_index]
    record_starts = np.flatnonzero(~is_continuation)
    return record_starts[:-1], _join_strings(lines, record_starts, b"\n")


def format_lines(records: pa.RecordBatch) -> bytes:
    """Serialize party records as CRLF-separated CSV. Characters that do not round-trip through cp950 become ``?``."""
    cells = (
        _format_column(records[field.name], field.type).fill_null("")
        for field in PARTY_FIELDS
    )
    text = _join_strings(
        pc.binary_join_element_wise(*cells, ","), [0, records.num_rows], "\r\n"
    )[0].as_py()
    for character in set(text):
        if character.encode(ENCODING, "replace").decode(ENCODING) not in (
            character,
            "?",
        ):
            text = text.replace(character, "?")
    return text.encode(ENCODING, "replace")


def _format_column(values: pa.Array, data_type: str) -> pa.Array:
    strings = values.cast(pa.string())
    if data_type == "string":
        quoted = pc.binary_join_element_wise(
            '"', pc.replace_substring(strings, '"', '""'), '"', ""
        )
        return pc.if_else(
            pc.match_substring_regex(strings, '[",\r\n]'), quoted, strings
        )
    if data_type == "double":
        has_exponent = pc.match_substring(strings, "e").fill_null(False)
        decimal_strings = [
            np.format_float_positional(value, trim="-")
            for value in values.filter(has_exponent).to_numpy()
        ]
        strings = pc.replace_with_mask(
            strings, has_exponent, pa.array(decimal_strings, pa.string())
        )
        return pc.if_else(pc.is_finite(values), strings, None)
    return strings


def _split(lines: pa.Array) -> _Fields:
    """Split lines on commas and reparse those with quotes. Lines with invalid bytes or an unclosed quote get no fields."""
    utf8_bytes = (
        _join_strings(lines, [0, len(lines)], b"\n")[0]
        .as_py()
        .decode(ENCODING, "replace")
        .encode()
        + b"\n"
    )
    data = np.frombuffer(utf8_bytes, np.uint8)
    line_ends = np.flatnonzero(data == ord("\n"))
    if len(line_ends) > len(lines):
        line_ends = line_ends[
            np.cumsum(pc.count_substring(lines, "\n").to_numpy() + 1) - 1
        ]

    is_delimiter = data == ord(",")
    is_delimiter[line_ends] = True
    field_ends = np.flatnonzero(is_delimiter)
    offsets = np.append(0, field_ends - np.arange(len(field_ends))).astype(np.int32)
    validity_bitmap = np.packbits(np.diff(offsets) > 0, bitorder="little")
    cells = pa.Array.from_buffers(
        pa.string(),
        len(field_ends),
        [*map(pa.py_buffer, (validity_bitmap, offsets, data[~is_delimiter]))],
    )
    line_bounds = np.append(0, np.searchsorted(field_ends, line_ends) + 1)
    starts = line_bounds[:-1].copy()
    widths = np.diff(line_bounds)
    reparsed_cells = []

    for line_index in np.unique(
        np.searchsorted(line_ends, np.flatnonzero(data == ord('"')))
    ):
        fields = _split_fields(lines[line_index].as_py().decode(ENCODING, "replace"))
        starts[line_index], widths[line_index] = len(cells) + len(reparsed_cells), len(
            fields
        )
        reparsed_cells += fields
    undecodable = np.zeros(len(lines), bool)
    undecodable[
        np.searchsorted(
            line_ends,
            [
                match.start()
                for match in re.finditer(_REPLACEMENT_CHAR_BYTES, utf8_bytes)
            ],
        )
    ] = True
    return _Fields(
        pa.concat_arrays([cells, pa.array(reparsed_cells, pa.string())]),
        starts,
        widths * ~undecodable,
        undecodable,
    )


def _join_strings(
    values: pa.Array, offsets: Sequence[int], separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, values), pa.scalar(separator, values.type)
    )


def _split_fields(line: str) -> list[str | None]:
    """Split a line into fields. Returns an empty list if a quote is unclosed."""
    fields, previous_end = [], 0
    for match in re.finditer(_FIELD_PATTERN, line + ","):
        if match.start() != previous_end:
            return []
        fields.append((match[1] or "").replace('""', '"') + match[2] or None)
        previous_end = match.end()
    return fields


def _parse_header(header: list[str]) -> list[int]:
    """Return the header's column count followed by each party field's index, or all zeros if a field is missing."""
    if any(field.header not in header for field in PARTY_FIELDS):
        return [0] * (1 + len(PARTY_FIELDS))
    return [len(header), *(header.index(field.header) for field in PARTY_FIELDS)]


def _cast_column(raw_values: pa.Array, data_type: str) -> pa.Array:
    """Cast strings to ``data_type``. Numeric casts yield null for values that are not plain decimals or do not fit."""
    if data_type == "string":
        return raw_values
    if data_type == "double":
        is_decimal = pc.match_substring_regex(raw_values, _DECIMAL_PATTERN)
        return pc.if_else(is_decimal, pc.ascii_trim(raw_values, " +"), None).cast(
            pa.float64()
        )
    # Integer fields are low-cardinality codes and counts, so parse each distinct value only once.
    encoded_values = raw_values.dictionary_encode()
    limits = np.iinfo(_INTEGER_TYPES[data_type])
    parsed_values = [
        _parse_integer(text, limits) for text in encoded_values.dictionary.to_pylist()
    ]
    return pa.array(parsed_values, _INTEGER_TYPES[data_type]).take(
        encoded_values.indices
    )


def _parse_integer(text: str, limits: np.iinfo) -> int | None:
    match = re.fullmatch(_INTEGER_PATTERN, text)
    return (
        value
        if match and limits.min <= (value := int(match[1] + match[2])) <= limits.max
        else None
    )


def _invalid_date_mask(*date_parts: pa.Array) -> np.ndarray:
    """Flag rows whose Minguo year, month and day are all non-null but do not form a valid date in years 1 to 9999."""
    roc_year, month, day = (
        part.fill_null(0).to_numpy().astype("int64") for part in date_parts
    )
    year = roc_year + MINGUO_OFFSET
    month_start = np.datetime64("0000-01") + (12 * year + month - 1)
    days_in_month = ((month_start + 1).astype("datetime64[D]") - month_start).astype(
        "int64"
    )
    is_valid = (
        (1 <= year)
        & (year <= 9999)
        & (1 <= month)
        & (month <= 12)
        & (1 <= day)
        & (day <= days_in_month)
    )
    return ~is_valid & ~np.any([_null_mask(part) for part in date_parts], axis=0)


def _null_mask(values: pa.Array) -> np.ndarray:
    return values.is_null().to_numpy(zero_copy_only=False)
