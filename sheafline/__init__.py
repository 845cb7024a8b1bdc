"""Sheafline: Spark jobs for harvesting scholarly metadata over OAI-PMH.

The jobs read fetched responses and worker logs, and produce typed record and paper tables, harvest
audits and pending requests.
"""

__version__ = "0.1.0"
