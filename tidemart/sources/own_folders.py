"""Registry of folders created by this process. The library never deletes any other folder."""

import uuid

from tidemart.sources.location import Location

_owned_folders: set[str] = set()


def create_owned_folder(parent: Location, prefix: str = "") -> Location:
    """Return a unique folder location and register it as owned by this process."""
    folder = parent / f"{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(folder.path)
    return folder


def remove_if_owned(folder: Location) -> bool:
    """Delete `folder` only if it or an ancestor is owned, and return whether it was deleted."""
    parts = folder.path.split("/")
    for depth in range(len(parts), 0, -1):
        if "/".join(parts[:depth]) in _owned_folders and ".." not in parts[depth:]:
            folder.remove()
            descendants = [
                path
                for path in _owned_folders.copy()
                if path.startswith(f"{folder.path}/")
            ]
            _owned_folders.difference_update([folder.path, *descendants])
            return True
    return False
