"""Reference invoice parser that processes one file at a time using the standard library."""

import csv
import io
import re
import zipfile
from calendar import monthrange
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from tests.support import packages


class Rejected(Exception):
    """Raised when a package is rejected. The message is the rejection code."""


def require(condition, code="UNKNOWN_LAYOUT"):
    if not condition:
        raise Rejected(code)


def type_of(name):
    return name.rpartition(".")[2].lower() if "." in name else ""


def read_archive_members(file):
    if type_of(file["path"]) not in ("zip", "xlsx"):
        return {"": file["content"]}
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        for entry in archive.infolist():
            has_unsafe_name = (
                re.search(r"^/|\\|(^|/)\.\.(/|$)", entry.filename)
                or archive.namelist().count(entry.filename) > 1
            )
            require(
                not has_unsafe_name
                and entry.external_attr >> 28 != 0xA
                and not entry.flag_bits % 2,
                "UNSAFE_ARCHIVE",
            )
        require(
            sum(e.file_size for e in archive.infolist()) <= 100 * len(file["content"]),
            "UNSAFE_ARCHIVE",
        )
        require(archive.testzip() is None, "CORRUPT_ARCHIVE")
        return {
            entry.filename: archive.read(entry)
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except Rejected:
        raise
    except Exception as error:
        raise Rejected("CORRUPT_ARCHIVE") from error


def select_parser(file):
    members = read_archive_members(file)
    file_type = type_of(file["path"])
    if file["provider"] == "oak":
        member_types = set(map(type_of, members)) if file_type == "zip" else {file_type}
        require(not member_types >= {"pdf", "dat"}, "AMBIGUOUS_ROUTE")
        file_type = " ".join(member_types)
    parser = PARSERS.get((file["provider"], file_type))
    require(parser, "UNSUPPORTED_TYPE")
    require(parser is not record_archive or "rec001.txt" in members, "MISSING_MEMBER")
    return parser


def parse(file):
    """Return `(parser_key, status, charges, reference count)`. The last two are populated only if parsing succeeds."""
    parser = None
    try:
        parser = select_parser(file)
        records = list(parser(file, read_archive_members(file)))
        charges = [record for record in records if record]
        amounts_valid = all(
            re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]{1,6})?", charge["amount"] or "")
            for charge in charges
        )
        require(amounts_valid, "INVALID_AMOUNT")
        require(charges, "NO_LINES")
    except Rejected as rejection:
        return parser and parser.__name__, str(rejection), [], None
    charges = [
        charge | {"file_id": file["file_id"], "amount": Decimal(charge["amount"])}
        for charge in charges
    ]
    return parser.__name__, "parsed", charges, len(records) - len(charges)


def parse_lines(file):
    parser_key, _, charges, _ = parse(file)
    if parser_key != "workbook":
        return charges
    split_ratios = {"power": Decimal("0.65"), "space": Decimal("0.35")}
    return [
        charge
        | {
            "component": name,
            "amount": (charge["amount"] * ratio).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
        }
        for charge in charges
        for name, ratio in (
            split_ratios
            if charge["description"] == "Shared infrastructure"
            else {"whole": 1}
        ).items()
    ]


def clean(value):
    return (value or "").strip(" ") or None


def day(text, pattern=r"(?P<y>[0-9]{4})-(?P<m>[0-9]{2})-(?P<d>[0-9]{2})"):
    match = re.fullmatch(pattern, text or "")
    try:
        return match and date(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


def charge(
    number, invoice, account, service, description, start, end, amount, **extra_fields
):
    columns = (
        "source_row",
        "invoice_id",
        "account",
        "service_id",
        "description",
        "period_start",
        "period_end",
        "amount",
    )
    return (
        dict(
            zip(
                columns,
                (
                    number,
                    invoice,
                    account,
                    service,
                    description,
                    day(start),
                    day(end),
                    amount,
                ),
            )
        )
        | extra_fields
    )


def decode_utf8(content):
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise Rejected("UNKNOWN_LAYOUT") from error


def parse_pipe_delimited(content):
    return [
        list(map(clean, line.split("|")))
        for line in decode_utf8(content).replace("\r\n", "\n").split("\n")
        if line
    ]


def record_archive(file, members):
    header = parse_pipe_delimited(members["rec001.txt"])
    require(len(header) == 1 and len(header[0]) == 4)
    yield None
    for name in members.keys() - {"rec001.txt"}:
        require(re.fullmatch(r"rec0(02|04|05|06|10)\.txt", name))
        for number, fields in enumerate(parse_pipe_delimited(members[name]), start=1):
            require(len(fields) == 6)
            raw_service_id, circuit, *rest = fields
            service_id = (
                "10000"
                if name == "rec004.txt"
                else raw_service_id and (raw_service_id.lstrip("0") or "0")
            )
            extra_fields = {
                "member": name,
                "service_id_raw": raw_service_id,
                "alternate_id": circuit,
            }
            yield (
                None
                if name == "rec002.txt"
                else charge(number, *header[0][:2], service_id, *rest, **extra_fields)
            )


def voice_records(file, members):
    for name, content in members.items():
        records = parse_pipe_delimited(content)
        require(records and records[0][0] == "HEAD" and len(records[0]) == 4)
        yield None
        for number, (tag, *fields) in enumerate(records[1:], start=2):
            require({"SRVS": 5, "WUSG": 5, "NOTE": 1}.get(tag) == len(fields))
            yield (
                None
                if tag == "NOTE"
                else charge(
                    number, *records[0][1:3], *fields, member=name, record_family=tag
                )
            )


def page_text(file, members):
    records = [
        (page, number, re.split(" +", line.strip(" "), maxsplit=5))
        for page, text in enumerate(file["pages"] or [], start=1)
        for number, line in enumerate(filter(clean, (text or "").split("\n")), start=1)
    ]
    headers = [
        tokens[1::2]
        for _, _, tokens in records
        if len(tokens) == 4 and tokens[::2] == ["Invoice", "Account"]
    ]
    require(headers)
    for page, number, (tag, *tokens) in records:
        require(tag != "SVC" or len(tokens) >= 4)
        description = clean("".join(tokens[4:]))
        yield (
            charge(
                number,
                *headers[0],
                tokens[0],
                description,
                *tokens[1:4],
                source_page=page
            )
            if tag == "SVC"
            else None
        )


def csv_records(content, *headers):
    text = decode_utf8(content)
    unquoted = re.sub(r'(^|(?<=[,\n]))"([^"]|"")*"(?=,|\r?\n|\Z)', "x", text)
    require('"' not in unquoted and "\r" not in unquoted.replace("\r\n", ""))
    records = [
        list(map(clean, record))
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ]
    require(records and records[0] in [header.split(",") for header in headers])
    require(all(len(record) == len(records[0]) for record in records))
    return [
        (number, dict(zip(records[0], record)))
        for number, record in enumerate(records[1:], start=2)
    ]


def tabular_charge(number, row, **overrides):
    values = (
        row.get(name)
        for name in (
            "Invoice",
            "Account",
            "Service",
            "Description",
            "From",
            "To",
            "Amount",
        )
    )
    return charge(number, *values, alternate_id=row.get("Circuit")) | overrides


def month_period(reference_date):
    month_end = reference_date and reference_date.replace(
        day=monthrange(reference_date.year, reference_date.month)[1]
    )
    return {
        "period_start": reference_date and reference_date.replace(day=1),
        "period_end": month_end,
    }


def detail_csv(file, members):
    yield None
    for number, row in csv_records(
        members[""], packages.CURRENT_DETAIL_HEADER, packages.LEGACY_DETAIL_HEADER
    ):
        if "Description" in row:
            start, end = (
                day(row[name], r"(?P<d>\d\d)/(?P<m>\d\d)/(?P<y>\d{4})")
                for name in ("From", "To")
            )
            yield tabular_charge(number, row, period_start=start, period_end=end)
        else:
            description = (
                row["CALL_TYPE"]
                or row["Number Description 2"]
                or row["Service Description 2"]
            )
            yield tabular_charge(
                number, row, description=description or row["Number Description 1"]
            )


def issue_month_csv(file, members):
    yield None
    for number, row in csv_records(members[""], packages.ISSUE_MONTH_HEADER):
        yield tabular_charge(
            number,
            row,
            trace_label=row["Folder"],
            **month_period(day(row["Issue Date"]))
        )


def prior_month_csv(file, members):
    yield None
    for number, row in csv_records(members[""], packages.PRIOR_MONTH_HEADER):
        invoice_date = day(row["Invoice Date"])
        yield tabular_charge(
            number,
            row,
            **month_period(
                invoice_date and invoice_date.replace(day=1) - timedelta(days=1)
            )
        )


def workbook(file, members):
    try:
        sheet = ElementTree.fromstring(decode_utf8(members[packages.SHEET]))
        shared_strings = list(
            ElementTree.fromstring(
                decode_utf8(members.get(packages.STRINGS, b"<sst/>"))
            )
        )
        rows = {
            int(row.get("r")): {
                cell.get("r")[0]: clean(
                    "".join(
                        (
                            shared_strings[int(cell[0].text)]
                            if cell.get("t") == "s"
                            else cell
                        ).itertext()
                    )
                )
                for cell in row
            }
            for row in sheet.iterfind("{*}sheetData/{*}row")
            if len(row)
        }
    except (LookupError, ElementTree.ParseError) as error:
        raise Rejected("UNKNOWN_LAYOUT") from error
    header = rows.pop(1, None)
    require(header == dict(zip("ABCDEFGH", packages.WORKBOOK_HEADER.split(","))))
    yield None
    for number, cells in rows.items():
        require(cells.keys() <= header.keys())
        yield tabular_charge(
            number, {header[column]: value for column, value in cells.items()}
        )


PARSERS = {
    ("alder", "zip"): record_archive,
    ("teak", "csv"): detail_csv,
    ("oak", "dat"): voice_records,
    ("oak", "pdf"): page_text,
    ("vine", "csv"): issue_month_csv,
    ("maple", "csv"): prior_month_csv,
    ("elm", "xlsx"): workbook,
}
