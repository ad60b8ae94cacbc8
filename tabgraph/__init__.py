"""tabgraph: table and graph analytics written as plain Spark DataFrame functions.

Every operator takes DataFrames (and plain Python parameters) and returns a
DataFrame, so operators compose with ``df.transform`` and Catalyst plans the
whole chain.  Sub-packages:

* ``tabgraph.sources``    readers and writers (delimited text, JSON, packed binary, bucketed tables)
* ``tabgraph.functions``  Column-level helpers (bands, bins, scales, ASCII folding)
* ``tabgraph.operators``  relational, graph, flow, cleaning, text, shaping and tree operators
* ``tabgraph.plans``      ready-made report jobs that read named tables from a folder
* ``tabgraph.streaming``  incremental versions of the jobs that accept new rows continuously
"""

__version__ = "0.1.0"
