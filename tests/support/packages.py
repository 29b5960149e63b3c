"""Builders for synthetic invoice packages in every supported layout."""

import io
import warnings
import zipfile
from xml.sax.saxutils import escape

from tests.support.data import START

CURRENT_DETAIL_HEADER = (
    "Invoice,Account,Service,Circuit,From,To,Amount,"
    "CALL_TYPE,Number Description 2,Service Description 2,Number Description 1"
)
LEGACY_DETAIL_HEADER = "Invoice,Account,Service,From,To,Amount,Description"
ISSUE_MONTH_HEADER = (
    "Invoice,Account,Issue Date,Folder,Service,Circuit,Description,From,To,Amount"
)
PRIOR_MONTH_HEADER = (
    "Invoice,Account,Invoice Date,Service,Circuit,Description,From,To,Amount"
)
WORKBOOK_HEADER = "Invoice,Account,Service,Circuit,Description,From,To,Amount"
SHEET = "xl/worksheets/sheet1.xml"
STRINGS = "xl/sharedStrings.xml"


def package(file_id, provider, name, content, **overrides):
    """Build an `invoice_files` row."""
    content = content.encode() if isinstance(content, str) else content
    row = {
        "file_id": file_id,
        "run_id": file_id,
        "provider": provider,
        "path": f"upload/{provider}/{name}",
    }
    return row | {"arrived_at": START, "content": content} | overrides


def make_zip(members):
    """Build a ZIP archive from `(name or ZipInfo, content)` pairs, preserving duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(
                zipfile.ZipInfo(name) if isinstance(name, str) else name,
                content,
                zipfile.ZIP_DEFLATED,
            )
    return buffer.getvalue()


def csv_text(header, records, newline="\n"):
    """Serialize records as CSV, quoting fields only when required."""

    def quote_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n')
            else value
        )

    return (
        newline.join(
            [header, *(",".join(map(quote_field, record)) for record in records)]
        )
        + newline
    )


def workbook_parts(records, shared=True):
    """Build the XML parts of a workbook with the header in its first row. Cells with empty values are omitted."""
    shared_strings, rows = [], []
    for row_number, record in enumerate(
        [WORKBOOK_HEADER.split(","), *records], start=1
    ):
        cells = ""
        for column, value in zip("ABCDEFGHIJ", record):
            text = f'<t xml:space="preserve">{escape(value)}</t>'
            if value and column == "H" and row_number > 1:
                cells += f'<c r="H{row_number}"><v>{escape(value)}</v></c>'
            elif value and shared:
                cells += f'<c r="{column}{row_number}" t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si>{text}</si>")
            elif value:
                cells += (
                    f'<c r="{column}{row_number}" t="inlineStr"><is>{text}</is></c>'
                )
        rows.append(f'<row r="{row_number}">{cells}</row>')
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    return {
        SHEET: f'<?xml version="1.0"?>\n<worksheet {namespace}><sheetData>{"".join(rows)}</sheetData></worksheet>',
        STRINGS: (
            f"<sst {namespace}>{''.join(shared_strings)}</sst>"
            if shared_strings
            else f"<sst {namespace}/>"
        ),
    }


def random_package(rng, file_id):
    """Generate a package with edge-case values. About half have deliberately corrupted text or archives."""

    def random_text():
        return rng.choice(
            [
                "Link",
                " padded ",
                "a  b",
                "",
                "  ",
                "ünï 🙂",
                "<&>",
                "\ttab",
                "Shared infrastructure",
            ]
        )

    def random_free_text():
        return rng.choice(
            [
                random_text(),
                'say "hi"',
                "a,b",
                "two\nlines",
                "x\n\ny",
                '"',
                "back\\slash",
            ]
        )

    def random_date():
        return rng.choice(
            [
                "2024-01-01",
                "2024-01-31",
                "2024-03-31",
                "2023-02-29",
                "2024-1-5",
                "",
                "31/01/2024",
            ]
        )

    def random_amount():
        valid_amounts = ["10", "-2.665", "2.675", " 0.00 ", "999999999.999999", "007.5"]
        return rng.choice(
            valid_amounts
            if rng.random() < 0.97
            else ["1e3", "", "1.", "+1", "1.1234567", "١"]
        )

    def random_service_id():
        return rng.choice(["svc-001", "svc-002", "00120", "000", " 120 ", ""])

    def random_value(column):
        generators = {
            "Invoice": lambda: "INV-1",
            "Account": lambda: rng.choice(["A", "A", " B", ""]),
        }
        generators |= {
            "Service": random_service_id,
            "Circuit": lambda: rng.choice(["c1", "c2", ""]),
            "Amount": random_amount,
        }
        return generators.get(
            column,
            (
                random_date
                if column in ("From", "To") or "Date" in column
                else random_free_text
            ),
        )()

    def random_records(header):
        return [
            [random_value(column) for column in header.split(",")]
            for _ in range(rng.choice([0, 1, 3, 6]))
        ]

    def encode_with_faults(content):
        data = rng.choice([b"", b"", b"\xef\xbb\xbf"]) + content.encode()
        offset = rng.randrange(len(data) + 1)
        corrupted = [
            data[:offset],
            b"",
            *(
                data[:offset] + byte + data[offset:]
                for byte in (b"\xff", b'"', b"\n", b"|", b",")
            ),
        ]
        return rng.choice(corrupted) if rng.random() < 0.15 else data

    def encode_pipe_delimited(lines):
        return encode_with_faults(
            rng.choice(["\n", "\r\n", "\n\n"]).join(map("|".join, lines))
            + rng.choice(["", "\n"])
        )

    def zip_with_faults(members):
        extra_members = [
            ("../up", ""),
            ("/abs", ""),
            ("a\\b", ""),
            ("notes.txt", ""),
            ("x.pdf", "%"),
            ("dir/", ""),
        ]
        extra_members += [("big.dat", "0" * 500_000), *list(members.items())[:1]]
        data = make_zip(
            [
                *members.items(),
                *([rng.choice(extra_members)] if rng.random() < 0.2 else []),
            ]
        )
        return (
            rng.choice([data[:-9], data[:45] + b"\0\1\2" + data[48:]])
            if rng.random() < 0.1
            else data
        )

    def random_voice_file():
        body = [
            [
                rng.choice(["SRVS", "WUSG"]),
                random_service_id(),
                random_text(),
                random_date(),
                random_date(),
                random_amount(),
            ]
            for _ in range(3)
        ]
        extra_record = rng.choice(
            [["NOTE", '"x"']] * 8 + [["HEAD", "I", "A", "1"], ["OTHER", "x"]]
        )
        return encode_pipe_delimited(
            [["HEAD", f"INV-{rng.randrange(3)}", "A", "9"], *body, extra_record]
        )

    layout_index = file_id % 9
    if layout_index < 4:
        provider = ("teak", "teak", "vine", "maple")[layout_index]
        header = (
            CURRENT_DETAIL_HEADER,
            LEGACY_DETAIL_HEADER,
            ISSUE_MONTH_HEADER,
            PRIOR_MONTH_HEADER,
        )[layout_index]
        content = encode_with_faults(
            csv_text(header, random_records(header), rng.choice(["\n", "\r\n", "\n\n"]))
        )
        row = package(
            file_id, provider, rng.choice(["a.csv", "b c.CSV", "_d.csv"]), content
        )
    elif layout_index == 4:
        members = (
            {"rec001.txt": encode_pipe_delimited([["INV-1", "A", random_date(), "9"]])}
            if rng.random() < 0.9
            else {}
        )
        for family in rng.sample(["002", "004", "005", "006", "010"], 2):
            lines = [
                [
                    random_service_id(),
                    "c1",
                    random_text(),
                    random_date(),
                    random_date(),
                    random_amount(),
                ]
                for _ in range(rng.randrange(4))
            ]
            members[f"rec{family}.txt"] = encode_pipe_delimited(lines)
        row = package(file_id, "alder", "a.ZIP", zip_with_faults(members))
    elif layout_index == 5:
        row = package(file_id, "oak", "a.dat", random_voice_file())
    elif layout_index == 6:
        row = package(
            file_id,
            "oak",
            "a.zip",
            zip_with_faults(
                {f"v/{n}.DAT": random_voice_file() for n in range(rng.randrange(3))}
            ),
        )
    elif layout_index == 7:
        lines = [
            f"  SVC s{n}  {random_date() or '-'} {random_date() or '-'} {random_amount()} {random_text()}"
            for n in range(rng.randrange(4))
        ]
        lines += [
            "  ",
            "SVCS total 5",
            "Invoice A Account B C",
            "Invoice  LATE Account X",
        ][: rng.randrange(5)]
        pages = [
            rng.choice([" Invoice INV-1 Account A "] * 5 + ["Invoice INV-1"]),
            None,
            "",
            "\n".join(lines),
        ]
        row = package(
            file_id, "oak", "a.pdf", "%PDF", pages=rng.choice([pages] * 9 + [None, []])
        )
    else:
        body = random_records(WORKBOOK_HEADER) + rng.choice(
            [[], [], [[""] * 8], [["x"] * 9]]
        )
        parts = workbook_parts(rng.sample(body, len(body)), shared=rng.random() < 0.5)
        name = rng.choice([SHEET, STRINGS])
        parts[name] = rng.choice(
            [parts[name]] * 12 + [parts[name][:-3], parts[name] + "junk", b"\xff"]
        )
        row = package(file_id, "elm", "a.xlsx", zip_with_faults(parts))
    return row | rng.choice(
        [{}] * 20 + [{"provider": "Teak"}, {"provider": "oak"}, {"path": "upload/csv"}]
    )
