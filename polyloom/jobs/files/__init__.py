"""Jobs that process files in object storage: CSV, JSON, XML, workbooks, archives, logs and web pages."""
