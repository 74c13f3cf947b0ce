"""The command line program on made-up files."""

import os
import subprocess
import sys

from kwtally.__main__ import main


def _written(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts).splitlines()


def test_writes_both_reports_once(spark, workdir, capsys):
    os.makedirs(f"{workdir}/in/sub")
    for name, text in (("New York", "sports Sports\nart"), ("sub/Ohio", "Sports, politics"), ("_log", "sports")):
        with open(f"{workdir}/in/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    assert main([f"{workdir}/in", f"{workdir}/out"]) == 0
    assert _written(f"{workdir}/out/counts") == ["New York:sports\t2", "Ohio:politics\t1", "Ohio:sports\t1"]
    assert _written(f"{workdir}/out/ranking") == ["politics:1\tOhio", "sports:2\tNew York", "sports:1\tOhio"]
    assert main([f"{workdir}/in", f"{workdir}/out"]) == 1 and "exists" in capsys.readouterr().err
    assert main([f"{workdir}/in", f"{workdir}/art", "--keyword", "art", "--top", "1"]) == 0
    assert _written(f"{workdir}/art/ranking") == ["art:1\tNew York"]


def test_failure_gives_an_exit_code(workdir):
    command = [sys.executable, "-m", "kwtally", f"{workdir}/missing", f"{workdir}/out"]
    ended = subprocess.run(command, capture_output=True, cwd=os.path.dirname(os.path.dirname(__file__)), timeout=120)
    assert ended.returncode != 0
