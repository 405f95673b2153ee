"""martforge: clinical reporting marts built as Spark DataFrame jobs.

The package turns raw electronic health record extracts (patients, MRNs,
procedure codes, appointments, charges, diagnoses and drug administrations)
into cleaned reporting marts, and ships the quality and utilisation reports
that sit on top of them.

Layout:

* ``functions``  column expressions (text keys, blank tests, name and key formats)
* ``operators``  reusable DataFrame operators (prefix joins, anti joins, unpivots,
  best row per key, connected components)
* ``sources``    schema-checked source reads and the partitioned mart store
* ``plans``      the mart builders, the nightly run and the reports
* ``streaming``  Structured Streaming jobs for the charges load and the
  appointment-set state
"""

__version__ = "0.1.0"
