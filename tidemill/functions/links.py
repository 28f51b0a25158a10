"""Column expressions for parsing URLs, object storage URIs and document links."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import empty_to_null


def extract_origin(url: Column) -> Column:
    """Extract the scheme and host of an HTTP(S) URL without normalizing them. Return null for other input."""
    return empty_to_null(F.regexp_extract(url, r"\Ahttps?://[^/?#]*", 0))


def last_path_segment(path: Column) -> Column:
    """Return the substring after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def split_bucket_uri(uri: Column, scheme: str = "s3") -> tuple[Column, Column]:
    """Split `scheme://BUCKET/PATH` into bucket and path. Both are null if either is missing or empty."""
    pattern = rf"(?s)\A{re.escape(scheme)}://([^/]+)/(.+)\z"
    return empty_to_null(F.regexp_extract(uri, pattern, 1)), empty_to_null(
        F.regexp_extract(uri, pattern, 2)
    )


@dataclass(frozen=True)
class DocumentService:
    """Hostnames of an online office suite that has several URL formats for the same file."""

    editor_host: str = "docs.example.com"
    drive_host: str = "drive.example.com"

    def file_id(self, url: Column) -> Column:
        """Extract the file ID from an editor or drive URL. Return null for other input."""
        editor_prefix = (
            rf"{re.escape(self.editor_host)}/(?:document|spreadsheets|presentation)/d/"
        )
        drive_prefix = rf"{re.escape(self.drive_host)}/(?:file/d/|open\?id=)"
        return empty_to_null(
            F.regexp_extract(
                url,
                rf"\Ahttps://(?:{editor_prefix}|{drive_prefix})([A-Za-z0-9_-]++)(?:/|\z)",
                1,
            )
        )

    def view_link(self, file_id: Column) -> Column:
        """Build the canonical URL for a file."""
        return F.concat(
            F.lit(f"https://{self.drive_host}/file/d/"), file_id, F.lit("/view")
        )
