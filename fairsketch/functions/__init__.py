"""Column expressions and NumPy routines that run on executors."""

from pyspark import cloudpickle

from fairsketch.functions import (
    cell_tree,
    center_batches,
    center_updates,
    count_packs,
    frequent_items,
    histograms,
    nearest,
    peeling,
    pricing,
    silhouettes,
    swaps,
)

# Pickle these modules by value so that executors do not need the package installed.
_POINT_MODULES = (
    cell_tree,
    center_batches,
    center_updates,
    nearest,
    pricing,
    silhouettes,
    swaps,
)
_ITEM_MODULES = (count_packs, frequent_items, histograms, peeling)
for _module in (*_POINT_MODULES, *_ITEM_MODULES):
    cloudpickle.register_pickle_by_value(_module)
