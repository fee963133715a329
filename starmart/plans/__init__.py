"""ETL steps that load raw documents into the lake and build dimension and fact tables from it."""
