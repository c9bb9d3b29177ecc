"""The command line lists every query with its one-line purpose."""

from fleetlog.__main__ import main
from fleetlog.plans.catalog import batch_queries


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name, fn in batch_queries().items():
        assert name in out and fn.__doc__
