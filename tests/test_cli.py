"""The command line, run as its own process."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from vibralert.__main__ import kafka_options
from vibralert.sinks.command_format import CommandFormat


class DeafHub(CommandFormat):
    """A device hub that refuses every command (made up for the test)."""

    @classmethod
    def name(cls):
        return "deaf-hub"

    def open_sender(self):
        raise ConnectionError("made-up failure")


def run_cli(*args):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run([sys.executable, "-m", "vibralert", *args], env=env, cwd=repo,
                          capture_output=True, text=True, timeout=600)


def test_backfill_and_recorded_bootstrap(sf0001, scratch):
    done = run_cli("backfill", "--tables", sf0001, "--out", f"{scratch}/out")
    assert done.returncode == 0, done.stderr[-2000:]
    for table in ("dashboard", "rejects", "alert_audit", "commands", "alert_posts"):
        assert os.path.isdir(f"{scratch}/out/{table}")
    assert pq.read_table(f"{scratch}/out/alert_audit").num_rows > 0
    done = run_cli("bootstrap", "--tables", sf0001, "--out", f"{scratch}/snap", "--recorded")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "profiles:" in done.stdout
    assert pq.read_table(f"{scratch}/snap/profiles").num_rows > 0
    done = run_cli("backfill", "--tables", sf0001, "--out", f"{scratch}/again", "--snapshot", f"{scratch}/snap")
    assert done.returncode == 0, done.stderr[-2000:]
    assert not os.path.exists(f"{scratch}/again/bootstrap")
    assert pq.read_table(f"{scratch}/again/alert_audit").num_rows == pq.read_table(f"{scratch}/out/alert_audit").num_rows


def test_kafka_settings_take_secrets_from_the_environment(monkeypatch):
    monkeypatch.setenv("DASHBOARD_LOGIN", "made-up=login;")  # invented for this test
    found = kafka_options("hub:9093", ["kafka.security.protocol=SASL_SSL", "kafka.sasl.jaas.config=env:DASHBOARD_LOGIN"])
    assert found == {"kafka.bootstrap.servers": "hub:9093", "kafka.security.protocol": "SASL_SSL",
                     "kafka.sasl.jaas.config": "made-up=login;"}


def test_bootstrap_needs_an_address_or_the_recorded_replies(sf0001, scratch):
    done = run_cli("bootstrap", "--tables", sf0001, "--out", f"{scratch}/snap")
    assert done.returncode != 0 and "--url is required" in done.stderr


def test_monitor_looks_thresholds_up_and_sends_commands(sf0001, scratch):
    import glob
    import json
    import shutil

    os.makedirs(f"{scratch}/landing")
    shutil.copy(f"{sf0001}/sensor_messages.parquet", f"{scratch}/landing/first.parquet")
    given = ("monitor", "--replay", f"{scratch}/landing", "--starting", "earliest", "--tables", sf0001, "--recorded", "--until-done",
             "--out", f"{scratch}/out", "--show-rows", "3")
    failed = run_cli(*given, "--command-format", "tests.test_cli:DeafHub")
    assert failed.returncode != 0 and "made-up failure" in failed.stderr
    done = run_cli(*given, "--command-format", "command-spool", "--command-option", f"path={scratch}/hub")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "only showing top 3 rows" in done.stdout
    outbox = pq.read_table(f"{scratch}/out/tables/commands").to_pylist()
    commits = [json.loads(line) for file in glob.glob(f"{scratch}/hub/commits/*") for line in open(file)]
    sent = [json.loads(line) for commit in commits for line in open(f"{scratch}/hub/commands/{commit['file']}")]
    assert sorted((c["device"], c["body"]) for c in sent) == sorted((c["device"], c["body"]) for c in outbox) and sent
