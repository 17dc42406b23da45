"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest
from throngmeter.cli import main


def test_collect_exits_on_missing_settings(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"store": "somewhere"}')
    with pytest.raises(SystemExit):
        main(["collect", str(tmp_path / "settings.json")])
    assert "missing settings: watchlist, landing, output" in capsys.readouterr().err
