"""Nightly runs on one store leave the same tables as all files at once."""

from __future__ import annotations

import datetime as dt
import threading

from closingbell.plans import  nightly


def test_next_files_are_taken_in_before_the_last_checks_end():
    taken_in, seen = [threading.Event() for _ in range(4)], []

    def steps(night):
        taken_in[night].set()
        yield
        seen.append(("prepare", night))
        yield
        seen.append(("merge", night))
        yield
        # Each check ends only once the files of the night after the next are in.
        assert taken_in[min(night + 2, 3)].wait(60)
        seen.append(("check", night))

    nightly.run_nights(steps(night) for night in range(4))
    place = {event: i for i, event in enumerate(seen)}
    assert len(place) == len(seen) == 12
    for night in range(4):
        assert place["prepare", night] < place["merge", night] < place["check", night]
        if night:
            assert place["merge", night - 1] < place["prepare", night]
            assert place["check", night - 1] < place["merge", night]
