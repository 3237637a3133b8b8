"""Extract relational tables to numbered part files with control totals."""
