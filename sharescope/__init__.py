"""sharescope: who can reach each cloud resource, computed with Spark.

From a point-in-time inventory snapshot (resources, their JSON policies, the
sharing lists of machine images and snapshots, the organisation's member
accounts and the import runs) the library works out which accounts each
resource is open to, labels it ``Public``, ``External Accounts``,
``In-Org Accounts`` or ``Private`` and writes a report ordered by severity.

Every step is a DataFrame-to-DataFrame function built from Spark's own column
expressions, so the same analysis runs on one account or on a very large
inventory. The evaluation reads only ``Effect``, ``Principal.AWS`` and the
account-naming ``Condition`` keys of a statement: it is an exposure audit, not a
full IAM policy evaluator (``Deny`` subtracts nothing; actions, resources,
``NotPrincipal`` and service principals are ignored).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
