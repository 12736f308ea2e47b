import weakref

from tessera.llm.memo import PieceMemo, forget_last_used, last_used


class Large:
    def __init__(self, name):
        self.name = name


def test_a_worker_frees_what_it_used_last():
    held = weakref.ref(last_used(Large, "a"))
    assert last_used(Large, "a") is held()
    forget_last_used()
    assert held() is None


def test_results_come_in_order_though_old_pieces_are_forgotten():
    memo = PieceMemo(lambda pieces: [p.upper() for p in pieces], 40)
    for k in range(60):
        pieces = ["often", f"rare{k}", "often", "", f"rare{k // 2}"]
        assert memo.results(pieces) == [p.upper() for p in pieces]
        assert len(memo.known) + len(memo.older) < 20
