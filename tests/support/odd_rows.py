"""Edge-case rows for every table. All keys, passphrases, card numbers and corrupt data are synthetic."""

import base64
import io
import json
import warnings
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import crypto

DAY = date(2025, 4, 1)
# This local time does not exist in central Europe because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 0, 120000)
SIZE_LABEL = "Content Length:"
PLAINTEXT_KEY = "C1EA" * 8


def make_zip(*members, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def card_header(key=""):
    return b"H01".ljust(65) + key.encode()


def card_detail(
    key=None,
    card_number="4000123412341234",
    holder=b"Ann",
    tail=b"20250101" + b"12.5".rjust(13) + b"0007Y",
):
    line = (
        b"02000000000042"
        + crypto.encrypt_ecb_hex(PLAINTEXT_KEY.encode(), card_number.encode()).encode()
        + holder.ljust(30)
        + tail
    )
    return line if key is None else line.ljust(1500) + key.encode()


def card_trailer(record_count):
    return b"T01%015d" % record_count


def _purchase_refs():
    def make_row(ref_offset, **overrides):
        return {
            "pur_ref_no": 900_000_000_000 + ref_offset,
            "version_no": 1,
            "trns_date": DAY,
            **overrides,
        }

    return [
        make_row(0),
        make_row(1, trns_date=None, maturity_date=date(9999, 12, 31), debtor_code=""),
        make_row(
            2,
            remark='a|b,"c"\\ \r\n\n\r😀 ไทย ',
            updated_at=DST_GAP_TIMESTAMP,
            debtor_code="é b ",
            update_by='"\\',
        ),
        make_row(
            3,
            remark="ends in a return\r",
            maturity_date=date(1, 1, 2),
            fac_fee_amt=Decimal("9999999999999999.99"),
        ),
        make_row(
            4,
            org_code=" +007 ",
            maturity_date=DAY,
            reverse_ar=False,
            fac_fee_amt=Decimal("0.00"),
            remark="",
        ),
        make_row(
            5,
            org_code="2147483648",
            maturity_date=date(2025, 12, 31),
            debtor_code="x" * 32,
            remark="y" * 40_000,
        ),
        make_row(
            6,
            org_code="1.0",
            maturity_date=date(2025, 1, 1),
            debtor_code="x" * 17,
            client_code="",
        ),
        make_row(
            7,
            version_no=3,
            updated_at=datetime(2025, 3, 20),
            trns_date=date(2025, 3, 23),
        ),
        make_row(
            7,
            version_no=2,
            updated_at=datetime(2025, 4, 8),
            trns_date=date(2025, 4, 27),
            client_code="older",
        ),
        make_row(2**62 + 1, pur_no=-5),
        # More duplicates than fit in the largest output file of any extract.
        *[make_row(8, fac_fee_amt=Decimal("-1.10"), pur_no=2**40)] * 10_100,
    ]


def _campaign_docs():
    def make_linked_doc(doc_id, parent_id):
        return json.dumps(
            {
                "_id": {"$oid": doc_id},
                "renews": {"$ref": "campaigns", "$id": {"$oid": parent_id}},
            }
        )

    def make_updated_doc(updated_at):
        return json.dumps({"campaign_id": 7, "updated_at": updated_at})

    json_docs = [
        '{"a":1} and more',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '"text"',
        " \n{ }\t",
        '{"_id":{"$oid":"numbers"},"cis_id":1.50,"campaign_name":true,"big":123456789012345678901234567890,"tiers":'
        '[7,null,{"remain":"7","point_amount":1.005,"tier_id":5},[{"unit":"hidden"}],{},'
        '{"unit":{"z":1e3,"a":[-0]},"remain":1.0,"point_amount":1e30,"start_progress":9223372036854775808}]}',
        r'{"twice":1,"a/b~":{"at":"2025-03-30T02:30:00.1234567Z"},"twice":null,"ก":"\u0001\/😀\"\\"}',
        '{"times":[["2025-01-01T00:00:00Z",{"at":"2025-01-01T00:00:00Z"}],{"at":"2025-02-30T00:00:00Z"},'
        '{"at":"2025-01-01T23:59:60Z"},{"at":"2025-01-01T00:00:00Z\\n"},{"at":{"$date":"2025-01-01T00:00:00.000Z"}}]}',
        json.dumps(
            {
                "badge": {
                    "$binary": {
                        "base64": base64.b64encode(b"a\xff\xef\xbf\xbd").decode(),
                        "subType": "00",
                    }
                }
            }
        ),
        '{"_id":[{"$oid":"x"}],"tiers":{"tier_id":["a","b"]},"cis_id":{"$oid":"y"},"campaign_name":"[1]"}',
        r'{"_id":{"$oid":7},"tiers":[{"unit":{"$date":"2025-01-01T00:00:00.5Z"},"remain":null,"group_id":"1:\\"},'
        r'{"remain":2,"tier_name":{"\u0061\"":["\u001f:",null,true]}}],"cis_id":1,"cis_id":":2"}',
        '{"deep":' * 60 + "[]" + "}" * 60,
        make_updated_doc({"$date": "2025-04-01T00:00:00Z"}),
        make_updated_doc({"$date": "2025-04-01T23:59:59.999Z"}),
        make_updated_doc({"$date": "2025-04-01T23:59:59.9995Z"}),
        make_updated_doc({"$date": "2025-04-31T00:00:00Z"}),
        make_updated_doc("2025-04-01T10:00:00Z"),
        make_linked_doc("self", "self"),
        *(make_linked_doc(f"ring{i}", f"ring{(i + 1) % 3}") for i in range(3)),
        make_linked_doc("into ring", "ring0"),
        make_linked_doc("link0", "replaced by a later copy"),
        *(make_linked_doc(f"link{i}", f"link{i - 1}") for i in range(20)),
    ]
    return [{"doc_seq": 10**12 + i, "doc_json": doc} for i, doc in enumerate(json_docs)]


def _card_lines():
    malformed_line = card_detail(
        " GOOD\t",
        holder=b"\x80\x81\xe9\r",
        tail=b"20250230" + b"1.234".rjust(13) + b" N/Ay",
    )
    files = {
        ("cardtxn_odd", 2): [
            card_header(),
            card_detail("SHORT"),
            card_detail("GOOD"),
            card_trailer(2),
        ],
        ("cardtxn_odd", 10): [
            b"",
            card_detail("good"),
            malformed_line,
            b"",
            b"02",
            card_detail(" GOOD", "not sixteen digi"),
            b"T",
        ],
        ("cardtxn_a/b %2F", 1): [
            card_detail("FIRST"),
            card_detail("NULL"),
            card_detail("HALF"),
            card_detail("LAST"),
        ],
        ("cardtxn_empty", 1): [card_header(), card_trailer(1)],
        ("cardmst_odd", 1): [card_header("SKIPPED")],
        ("cardmst_odd", 2): [
            card_header("GOOD"),
            card_detail(),
            b"stray",
            card_trailer(1),
        ],
        ("cardmst_blank", 1): [b""],
        ("other", 1): [card_header(" GOOD "), card_detail().upper(), card_trailer(1)],
    }
    return [
        {
            "feed": feed,
            "pos_dt": DAY,
            "file_no": file_no,
            "line_no": 10 * i - 5,
            "raw_bytes": line,
        }
        for (feed, file_no), lines in files.items()
        for i, line in enumerate(lines)
    ]


def _inbound_files(sender):
    header = b"pos_dt|transactions|card_id"
    quoted_header = b'"pos_dt"|"transactions"|"card_id"|"memo"\r\n'
    edge_case_lines = b"\r\n\r\n 2025-04-01 |+1|\r\n||\n1|2\n2025-4-1|1|1\r"
    edge_case_records = b'"2025-04-01"|"1"|"2"|"a|""\\\\\r\n\n"\r\n\r\n""|""|""|""\n"x"|""|""|""\n"cut\n'
    control_header = b'"record_count"|"timestamp"|"pos_date"\r\n'
    armored_message = crypto.armor(
        crypto.encrypt_for_key(b"sealed", sender["secret_key"])
    )
    symmetric_message = crypto.encrypt_with_passphrase(
        b"protected", "open sesame", compression=3
    )
    card_file = b"\n".join(
        [
            card_header(),
            card_detail("GOOD"),
            card_detail("NULL"),
            card_detail(""),
            card_trailer(3),
        ]
    )
    nested_card_file = b"\n".join([card_header(), card_detail("HALF"), card_trailer(1)])
    deeply_nested_zip = make_zip(("core.txt", b"never reached"))
    for depth in range(16):
        deeply_nested_zip = make_zip(
            ("in.zip", deeply_nested_zip), (f"{depth}.txt", b"")
        )
    files = {
        "top.csv": header,
        "odd/shallow_20250401.csv": header + b"\n\n",
        "odd/job/job_20250401.csv": b"",
        "odd/job/job_20250401_7_20250402_8_20250403.csv": header + edge_case_lines,
        "odd/job/job_202504011234 [a]:%20#.csv": b"\xef\xbb\xbf"
        + header
        + b"\n2025-04-01|2147483648|1\n|1|\xff\n",
        "odd/job/_sub/job_20250401.csv": b"card_id|x|card_id\n1|2| 3 ",
        "odd/job/.csv": b"\n",
        "odd/job/..hidden": b"\n",
        "odd/job/whole.": b"a\nb",
        "odd/job/d_batch-0.dat": quoted_header + edge_case_records,
        "odd/job/d_batch-03.dat": b"",
        "odd/job/d_batch-3.dat": quoted_header,
        "odd/job/d_batch-1234567890.dat": quoted_header + b"2025-04-01|1|2|plain",
        "odd/job/d.ctl": control_header + b'"5"\r\n"6"\r\n',
        "odd/job/alone.ctl": control_header + b'"0"|""|""',
        "odd/job/garbled.ctl": control_header + b'"1234567890123456789"|""|""\r\n',
        "odd/job/empty.zip": b"",
        "odd/job/no entries.zip": make_zip(),
        "odd/job/folders.zip": make_zip(("only/", b"")),
        "odd/job/twice.zip": make_zip(
            ("a..b", b"first"), ("a..b", b"last"), ("bad.zip", b"PK"), ("x/_.gz", b"1")
        ),
        "odd/job/absolute.zip": make_zip(("fine", b""), ("/etc/file", b"")),
        "odd/job/checksum.zip": make_zip(
            ("a", b"fine"), ("b", b"content"), method=0
        ).replace(b"content", b"CONTENT"),
        "odd/job/deep.zip": deeply_nested_zip,
        "odd/job/cards_20250401.zip": make_zip(
            ("cardtxn_2.txt", card_file),
            ("cardtxn_10.txt", card_file[66:]),
            ("x.txt", card_file),
            ("a/cardtxn_.txt", nested_card_file),
        ),
        "odd/job/cards_20250230.zip": make_zip(("cardtxn_1.txt", card_file)),
        "odd/job.d/plain.gpg": symmetric_message,
        "odd/job/empty.tar.gz.gpg": crypto.encrypt_with_passphrase(b"", "open sesame"),
        "odd/job/cut.gpg": symmetric_message[:-1],
        "odd/job/altered.gpg": symmetric_message[:-30]
        + bytes([symmetric_message[-30] ^ 1])
        + symmetric_message[-29:],
        "odd/job/nothing.gpg": b"",
        "odd/job/no key_pgp.txt": armored_message,
        "unknown/job/a.gpg": symmetric_message,
        f"{sender['area_nm']}/odd/crlf_pgp.txt": armored_message.replace(
            b"\n", b"\r\n"
        ),
        f"{sender['area_nm']}/odd/cut_pgp.txt": armored_message[:-9],
        f"{sender['area_nm']}/odd/nothing_pgp.txt": b"",
        f"{sender['area_nm']}/odd/mail.zip": make_zip(
            ("in/a_pgp.txt", armored_message), ("b_pgp.txt", b"plain")
        ),
    }
    return [
        {"file_path": path, "modified_at": DST_GAP_TIMESTAMP, "file_bytes": content}
        for path, content in files.items()
    ]


def _job_configs():
    def make_job(name, pattern, mode="IN_APPEND", **overrides):
        defaults = {"area_nm": "ODD", "source_dir": "odd/job"}
        return {
            "job_nm": name,
            "file_pattern": pattern,
            "load_mode": mode,
            **defaults,
            **overrides,
        }

    return [
        make_job("any/thing", "*"),
        make_job(
            "..", "*_YYYYMMDD*[a]:%2?#.csv", date_format="YYYYMM", source_type="lpm"
        ),
        make_job(
            "twice",
            "job_YYYYMMDD01_?_YYYYMMDD*",
            date_format="YYYY0M",
            source_type="LPM",
        ),
        make_job("no bytes", "job_YYYYMMDD.csv"),
        make_job("dots are literal", "job.YYYYMMDD.csv", date_format="D.M.YYYY"),
        make_job("no area", "*.csv", area_nm=None),
        make_job("whole area", "*.csv", source_dir="odd"),
        make_job("replace", "whole.", "IN_REPLACE"),
        make_job("replace empty", "job_20250401.csv", "IN_REPLACE", area_nm=""),
        make_job("replace below", "_sub/job_20250401.csv", "IN_REPLACE"),
        make_job("replace literally", "*.csv", "IN_REPLACE"),
        make_job("replace nothing", None, "IN_REPLACE"),
        make_job("unknown mode", "whole.", ""),
    ]


def _job_runs():
    def make_run(start, end, status="FAILED", **overrides):
        start, end = (
            offset if offset is None else DST_GAP_TIMESTAMP + timedelta(minutes=offset)
            for offset in (start, end)
        )
        timestamps = {"job_start_datetime": start, "job_end_datetime": end}
        return {
            "job_nm": "twice",
            "pos_dt": "2025-04-01",
            "job_status": status,
            **timestamps,
            **overrides,
        }

    sizes = (10, 50, 30, 20, 40, 9, 91, 90)
    return [
        *[make_run(-60, -40, job_message="B: x")] * 3,
        make_run(-60, -40, job_message="A: x"),
        make_run(-40, 0, job_message="not a class: x"),
        make_run(
            0,
            10,
            "SUCCESS",
            area_nm="Odd",
            extract_file_path=["a/", None, "a/b", "whole"],
            files_size=[1, None, 3],
        ),
        make_run(0, 5, scheduler_id="b"),
        make_run(10, 10, "RUNNING"),
        make_run(20, 90, scheduler_id="z"),
        make_run(30, 40, scheduler_id="b"),
        make_run(30, 40),
        make_run(30, 40, scheduler_id="", job_message=""),
        make_run(30, None),
        make_run(None, None, pos_dt="", extract_file_path=[], files_size=[]),
        make_run(5, 1, "SUCCESS", pos_dt="a/b=c %41"),
        *(
            make_run(None, 0, "SUCCESS", pos_dt=f"2025-02-1{day}", files_size=[size])
            for day, size in enumerate(sizes)
        ),
    ]


def _transfer_lines():
    def make_message(content, message_type="Progress"):
        return json.dumps({"MessageType": message_type, "MessageContent": content})

    lines_by_call = {
        -1: [
            " "
            + make_message(
                '{"TotalTransfers":"+5","TransfersCompleted":4,"JobStatus":"Old"}'
            )
            + "\r",
            make_message(
                '{"TotalTransfers":6.0,"TransfersCompleted":"9223372036854775808","JobStatus":7}',
                "EndOfJob",
            ),
            make_message('{"TransfersFailed":1} and more'),
            make_message('{"TransfersFailed":2}') + " and more",
            make_message({"TransfersFailed": 3}),
            make_message('{"TransfersFailed":" 4"}'),
        ],
        -2: [
            "Total Number of Transfers: 3",
            "7 Number of File Transfers Completed: 2",
            "Total Number of Transfers:",
        ],
        -3: ["no such file or directory", "Total Number of Transfers: 0"],
    }
    return [
        {"call_id": call_id, "line_no": line_no, "line_text": text}
        for call_id, lines in lines_by_call.items()
        for line_no, text in [*enumerate(lines)] * 2
    ]


def build_edge_case_rows(sender):
    """Return the edge-case rows to append to each table. Public-key messages are encrypted with ``sender``'s key."""
    base_call = {
        "transfer_id": -1,
        "attempt_no": 1,
        "exit_code": 1,
        "allow_zero_file": "True",
    }
    entries = [
        "INFO: a/..INFO: hidden.;  x/y",
        "INFO: job_20250401.csv.ctl",
        "job_202504 b",
        "INFO: sub/;",
        "whole",
    ]
    entries += [
        f"..hidden; {SIZE_LABEL} 1.00 B",
        f"d.ctl; {SIZE_LABEL} 1.00 KiB",
        *(f"empty.zip; {SIZE_LABEL} {n}.00 B" for n in (0, 9)),
    ]
    holidays = ["2025-02-30", "2025-4-2", "2025-04-05", "2025-04-05", " \t"]
    clear_keys = {"GOOD": PLAINTEXT_KEY, "NULL": None, "SHORT": "ABC", "HALF": "é" * 8}
    return {
        "purchase_refs": _purchase_refs(),
        "campaign_docs": _campaign_docs(),
        "card_lines": _card_lines(),
        "hsm_keys": [
            {"wrapped_key": wrapped_key, "clear_key": clear_key}
            for wrapped_key, clear_key in clear_keys.items()
        ],
        "inbound_files": _inbound_files(sender),
        "sender_keys": [
            {
                "area_nm": "odd",
                "pass_enc": base64.b64encode(b" open sesame\r\n").decode(),
            }
        ],
        "job_configs": _job_configs(),
        "job_runs": _job_runs(),
        "cloud_listing": [
            {"area_nm": "odd", "entry_text": entry} for entry in entries * 2
        ],
        "transfer_calls": [
            {**base_call, "call_id": -3},
            {**base_call, "call_id": -2},
            {**base_call, "call_id": -1, "exit_code": 0},
        ],
        "transfer_lines": _transfer_lines(),
        "holiday_lines": [
            {"file_name": "holiday_.txt", "line_text": line} for line in holidays
        ],
    }
