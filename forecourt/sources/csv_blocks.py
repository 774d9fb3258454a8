"""Find split points in large CSV files using the quoting rules of :mod:`forecourt.functions.csv_text`.

Only odd-length runs of quotes affect the quote state. A run at the start of a field toggles the state, and any
other run resets it to unquoted. Each byte range can therefore be summarized without knowing its initial state,
and the summaries combined in order afterwards. All code in this module runs on executors.
"""

import codecs
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLANK_LINES = rb"(?:\r?\n)*+"
_RECORD_PART = rb'[^"\n]++|(?<![^,\n])(?:"[^"]*+")++'
_HEADER_IN_PREFIX = re.compile(
    _BLANK_LINES + b"(?:" + _RECORD_PART + rb'|(?<=[^,\n"])"++)*+\n'
)
_HEADER_IN_FILE = re.compile(_BLANK_LINES + b"(?:" + _RECORD_PART + rb'|")*+\n?')
_PEEK_BYTES = 4096


def summarize_range(file: pa.NativeFile, start: int, stop: int) -> dict:
    """Summarize the state transitions caused by the quote runs that start in a byte range.

    ``cuts`` holds the offset of the first record boundary for each initial state: unquoted, then quoted. The
    final state is ``flips`` if ``resets`` is true, and ``(initial state + flips) % 2`` otherwise.
    """
    prev_byte = file.read_at(1, start - 1) if start else b"\n"
    content = file.read_at(stop - start, start)
    while content.endswith(b'"') and start + len(content) < file.size():
        content += file.read_at(_PEEK_BYTES, start + len(content))
    data = np.frombuffer(prev_byte + content, np.uint8)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(data == ord('"'), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    odd_run_starts = run_starts[
        (run_starts > 0)
        & (run_starts <= stop - start)
        & ((run_ends - run_starts) % 2 == 1)
    ]
    at_field_start = np.isin(data[odd_run_starts - 1], list(b",\n")) | (
        start + odd_run_starts - 1 == _text_start(file)
    )

    n_runs = np.arange(len(odd_run_starts) + 1)
    last_reset = np.maximum.accumulate(
        np.where(np.append(True, at_field_start), 0, n_runs)
    )
    flips = (n_runs - last_reset) % 2
    line_feeds = np.flatnonzero(data[1 : stop - start + 1] == ord("\n")) + 1
    runs_before = np.searchsorted(odd_run_starts, line_feeds)
    boundaries = (
        line_feeds[
            flips[runs_before] == (starts_quoted & (last_reset[runs_before] == 0))
        ]
        for starts_quoted in (0, 1)
    )
    return {
        "cuts": [
            start + int(offsets[0]) if offsets.size else None for offsets in boundaries
        ],
        "flips": int(flips[-1]),
        "resets": bool(last_reset[-1]),
        "has_quotes": b'"' in content,
    }


def read_range_with_header(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read a byte range with the file's header prepended, without duplicating any overlap."""
    header_end = _header_end(file)
    start = max(start, header_end)
    stop = max(stop, header_end)
    return file.read_at(header_end, 0) + file.read_at(stop - start, start)


def _text_start(file: pa.NativeFile) -> int:
    return (
        len(codecs.BOM_UTF8)
        if file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
        else 0
    )


def _header_end(file: pa.NativeFile) -> int:
    """Return the header's end offset. An unclosed quote can only be treated as literal text once EOF is reached."""
    start, length = _text_start(file), _PEEK_BYTES
    while start + length < file.size():
        if header_match := _HEADER_IN_PREFIX.match(file.read_at(length, start)):
            return start + header_match.end()
        length *= 4
    return start + _HEADER_IN_FILE.match(file.read_at(length, start)).end()
