from dockledger.cli import main

raise SystemExit(main())
