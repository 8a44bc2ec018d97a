"""Data quality audits for documents, pipeline state and the warehouse. Audits report issues but never fail a run."""
