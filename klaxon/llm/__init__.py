"""Preparation of text collections for language-model training: fingerprints, personal data and
secret scans, quality scores, source mixing, duplicate removal, decontamination and sharding.

Functions that run in Python workers are shipped by value, so executors need no copy of this
package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
