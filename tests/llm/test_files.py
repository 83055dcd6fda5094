"""Tests for atomic file writes under failed or concurrent task attempts."""

import pytest

from settlemill.llm.files import map_file, published


def test_failed_attempt_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    path = f"file:{tmp_path}/part"
    with published(path) as file:
        file.write(b"whole")
    with pytest.raises(InterruptedError), published(path) as file:
        file.write(b"ha")
        raise InterruptedError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "part": b"whole"
    }


def test_concurrent_attempts_do_not_interleave_or_affect_open_reader(tmp_path):
    path = f"file:{tmp_path}/part"
    with published(path) as slow_writer:
        slow_writer.write(b"sl")
        assert not (tmp_path / "part").exists()
        with published(path) as fast_writer:
            fast_writer.write(b"quick")
        mapped_buffer = map_file(path)
        slow_writer.write(b"ow")
    assert (mapped_buffer.to_pybytes(), map_file(path).to_pybytes()) == (
        b"quick",
        b"slow",
    )
