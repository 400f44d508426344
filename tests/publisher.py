"""A fake of the publisher's WebDAV server that serves a local directory without a socket."""

import io
from base64 import b64encode
from collections.abc import Callable
from email.utils import formatdate
from pathlib import Path
from urllib.parse import quote, unquote
from urllib.request import Request

# Dummy URL and token for tests.
URL = "https://registry.example/dav"
TOKEN = "test-token"


def make_fake_urlopen(root: str | Path) -> Callable:
    """Return a fake ``urlopen``, built as a closure so it can be serialized to executors."""
    auth_header = "Basic " + b64encode(f"{TOKEN}:".encode()).decode()

    def format_propfind_entry(path: Path) -> str:
        size = (
            f"<getcontentlength>{path.stat().st_size}</getcontentlength>"
            * path.is_file()
        )
        mtime = f"<getlastmodified>{formatdate(path.stat().st_mtime, usegmt=True)}</getlastmodified>"
        href = quote(f"/dav{str(path).removeprefix(str(root))}") + "/" * path.is_dir()
        properties = f"<propstat><prop>{mtime}{size}</prop></propstat>"
        return f"<response><href>{href}</href>{properties}</response>"

    def fake_urlopen(request: Request, timeout: float) -> io.BytesIO:
        if request.get_header("Authorization") != auth_header:
            raise PermissionError("401 Unauthorized")
        path = Path(str(root) + unquote(request.full_url.removeprefix(URL)))
        if (request.method, request.get_header("Depth")) == ("PROPFIND", "1"):
            entries = "".join(map(format_propfind_entry, [path, *path.iterdir()]))
            status = 207
            body = f'<multistatus xmlns="DAV:">{entries}</multistatus>'.encode()
        else:
            status, body = 200, path.read_bytes()
        response = io.BytesIO(body)
        response.status, response.headers = status, {"Content-Length": len(body)}
        return response

    return fake_urlopen
