import random

from rowtide.llm.bins import Bin, OpenBins


def test_best_fit_tree_search_matches_linear_scan():
    rng = random.Random(1)
    tree = OpenBins()
    reference_bins = []
    for number in range(3_000):
        reference_bins.append(Bin(number, rng.randrange(50), rng.randrange(16)))
        tree.add(reference_bins[-1])
        size, kind_mask = rng.randrange(70), rng.randrange(16)
        candidates = [
            bin
            for bin in reference_bins
            if bin.room >= size and not bin.barred & kind_mask
        ]
        best_fit = min(candidates, key=lambda bin: (bin.room, bin.number), default=None)
        assert tree.take_tightest(size, kind_mask) == best_fit
        if best_fit:
            reference_bins.remove(best_fit)


def test_tree_does_not_degenerate_on_sorted_inserts():
    tree = OpenBins()
    for number in range(20_000):
        tree.add(Bin(number, number, barred=int(number < 19_999)))
    assert tree.take_tightest(0, kinds=1).number == 19_999
