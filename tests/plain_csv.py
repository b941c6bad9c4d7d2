"""Sequential CSV reader used as a reference implementation for the parallel reader."""

from __future__ import annotations


def read_records(
    text: str, field_count: int
) -> list[tuple[int, int, str, list[str] | None]]:
    """Return (start line, line count, status, fields) for each record and each malformed line."""
    text = text if text.endswith("\n") else text + "\n"
    records = []
    line_no = 2
    offset = text.index("\n") + 1
    while offset < len(text):
        fields, end = _parse_record_at(text, offset)
        if fields is None or len(fields) != field_count:
            fields, end = None, text.index("\n", offset) + 1
        line_count = text.count("\n", offset, end)
        records.append((line_no, line_count, "ok" if fields else "broken", fields))
        line_no, offset = line_no + line_count, end
    return records


def _parse_record_at(text: str, start: int) -> tuple[list[str] | None, int]:
    fields, state = [""], "start"
    for offset in range(start, len(text)):
        match state, text[offset]:
            case "quoted", '"':
                state = "closed"
            case "quoted", char:
                fields[-1] += char
            case "closed", '"':
                fields[-1] += '"'
                state = "quoted"
            case "start", '"':
                state = "quoted"
            case _, "\n":
                return fields, offset + 1
            case _, ",":
                fields.append("")
                state = "start"
            case ("closed", _) | ("bare", '"'):
                break
            case _, char:
                fields[-1] += char
                state = "bare"
    return None, start
