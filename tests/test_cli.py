"""End-to-end test of the monthly close workflow through the CLI."""

from costmill.cli import main
from tests.odd_rows import COST_HEADER
from tests.worked_example import write_input_tables


def test_monthly_close_from_upload_to_verified_commentary(spark, tmp_path, capsys):
    def run_cli(command: str, *args) -> int:
        return main(
            [command, "--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
        )

    write_input_tables(tmp_path)
    inbox_dir = tmp_path / "inbox"
    report_dir = tmp_path / "report"
    inbox_dir.mkdir()
    (inbox_dir / "1_2026-10-03T09-30-00_cost.csv").write_text(
        f"{COST_HEADER}\n2026-8,F1,material,L3,900000\n", encoding="utf-8"
    )
    assert run_cli("init", "--data", tmp_path) == 0
    assert run_cli("close", "--inbox", inbox_dir, "--month", "2026-09") == 0
    capsys.readouterr()

    assert run_cli("search", "--today", "2026-10-25", '{"metric": "total_cost"}') == 0
    assert "1572500.00" in capsys.readouterr().out
    assert run_cli("search", '{"metric": "sales"}') == 1

    assert run_cli("report", "--month", "2026-09", "--out", report_dir) == 0
    assert run_cli("verify", report_dir / "commentary") == 0
    draft_path = report_dir / "commentary" / "F1" / "2026-09.md"
    draft_path.write_text(
        draft_path.read_text(encoding="utf-8").replace("[[+37.5|", "[[+37.6|"),
        encoding="utf-8",
    )
    assert run_cli("verify", report_dir / "commentary") == 1
    assert "VALUE_MISMATCH" in capsys.readouterr().out
